"""Handing training data over to those who must not see personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.lakehouse_jobs import landing
from strata.plans import lakehouse as lk
from strata.plans.training_release import training_examples
from strata.sources.sinks import register_table, write_parquet
from strata.sources.tables import checkpointed, new_run_dir

RELEASE_DB = "strata_release"


def release_training_data(spark: SparkSession, source_dir: str, secret: str) -> DataFrame:
    """Examples from readings whose phone and device belong to one curated customer, written
    as the tables ``train`` and ``test``; returns the rows of both. Keep ``secret`` for later
    releases, so that persons keep their names and their split."""
    z = landing(spark, source_dir)
    # Curated customers alone decide: their readings are trusted ones, on phone and device.
    pairs = lk.machine_learning_same_customer(z.readings, z.steps, z.customer_curated)
    examples = checkpointed(training_examples(pairs, secret))
    run_dir = new_run_dir(spark, "training_release")
    for split in ("train", "test"):
        path = write_parquet(examples.where(examples["split"] == split), f"{run_dir}/{split}")
        register_table(spark, RELEASE_DB, split, path)
    return spark.table(f"`{RELEASE_DB}`.`train`").unionByName(spark.table(f"`{RELEASE_DB}`.`test`"))
