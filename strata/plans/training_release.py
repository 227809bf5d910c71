"""Training examples that leave the company: readings of one second become one row, and a
keyed digest stands for the person.

The digest is the only trace of the email. It also decides whether a person belongs to the
training or the test set, so neither a rerun nor new readings can move anyone.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pseudonym(secret: str) -> Callable[[str], Column]:
    """A column function giving the HMAC-SHA-256 of a text in hex. It is computed in Python,
    as a secret in a SQL expression would show in query plans and event logs."""
    key = secret.encode()

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.new(key, t.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return digest


def training_examples(pairs: DataFrame, secret: str, window_ms: int = 1000, test_share: float = 0.2) -> DataFrame:
    """One row per person and window of ``window_ms`` with paired sensor readings.

    ``pairs`` are phone readings, each with the ``distanceFromObject`` of a device reading;
    repeated rows count once, and rows without a user or a time are left out. About
    ``test_share`` of all persons have the split 'test', the others 'train'."""
    if not secret:
        raise ValueError("a secret is needed: without one, anybody could work out the persons from known emails")
    magnitude = F.sqrt(sum(F.col(axis).cast("double") * F.col(axis).cast("double") for axis in "xyz"))
    windows = (
        pairs.where("user IS NOT NULL AND timestamp IS NOT NULL")
        .distinct()
        .withColumn("magnitude", magnitude)
        .groupBy("user", (F.col("timestamp") - F.pmod("timestamp", F.lit(window_ms))).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("magnitude").alias("mean_magnitude"),
            F.min("magnitude").alias("min_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.avg("distanceFromObject").alias("mean_distance"),
        )
    )
    place = F.conv(F.substring("person", 1, 8), 16, 10).cast("double") / F.lit(2.0**32)
    examples = windows.withColumn("person", pseudonym(secret)("user")).drop("user")
    return examples.select(
        "person", *examples.columns[:-1], F.when(place < test_share, "test").otherwise("train").alias("split")
    )
