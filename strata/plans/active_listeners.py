"""Active listeners of any period from small daily summaries.

A day's summary is a HyperLogLog sketch of its listeners, a few kilobytes however many
there are. Sketches of several days merge into one of all their listeners, in which
somebody active on many days counts once. Merging a sketch twice changes nothing, so a day
may have several summaries, such as one for plays that came late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 14  # 2**14 registers: a standard error of 0.8%
PERIODS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def daily_summaries(fact: DataFrame) -> DataFrame:
    """``(activity_date, listeners)`` for each day with plays."""
    return fact.groupBy(F.to_date("start_time").alias("activity_date")).agg(
        F.hll_sketch_agg("user_id", PRECISION).alias("listeners")
    )


def listeners_between(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """Listeners with a play from ``first`` to ``last``, both included."""
    within = summaries.where(F.col("activity_date").between(F.lit(first), F.lit(last)))
    return within.agg(F.hll_sketch_estimate(F.hll_union_agg("listeners"))).first()[0] or 0


def active_listeners(summaries: DataFrame) -> DataFrame:
    """For each day with plays, the listeners of the 1, 7 and 30 days that end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS.values()) - 1)))
    spread = summaries.select("listeners", "activity_date", later.alias("age"))
    spread = spread.select("listeners", "age", F.date_add("activity_date", F.col("age")).alias("activity_date"))
    counted = spread.join(summaries.select("activity_date").distinct(), "activity_date", "left_semi")
    merged = {
        name: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("listeners"))))
        for name, days in PERIODS.items()
    }
    return counted.groupBy("activity_date").agg(*[users.alias(name) for name, users in merged.items()])
