"""Stored forms of the songplays fact for frequent questions: one folder per month, daily
summaries of its listeners, and a cube of all subtotals that a dashboard shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.star import build_star, staged_inputs
from strata.plans import warehouse as wh
from strata.plans.active_listeners import active_listeners, daily_summaries
from strata.plans.reports import activity_cube
from strata.sources.sinks import ensure_database, register_table, write_parquet
from strata.sources.tables import new_run_dir, session_setting

MONTHLY_DB = "strata_monthly"
DASHBOARD_DB = "strata_dashboard"
MONTH = {"year": F.year, "month": F.month}


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns({name: part("start_time") for name, part in MONTH.items()})


def write_by_month(fact: DataFrame, database: str = MONTHLY_DB) -> DataFrame:
    """The fact as the managed table ``songplays`` with one folder per month, in place of
    an earlier one. A fact in time order gives each folder few files."""
    spark = fact.sparkSession
    ensure_database(spark, database, new_run_dir(spark, "monthly_fact"))
    table = f"`{database}`.`songplays`"
    _with_month(fact).write.format("parquet").mode("overwrite").partitionBy(*MONTH).saveAsTable(table)
    return spark.table(table)


def reload_months(fact: DataFrame, database: str = MONTHLY_DB) -> None:
    """Replace the months that occur in ``fact``; all other folders stay untouched."""
    spark, table = fact.sparkSession, f"`{database}`.`songplays`"
    rows = _with_month(fact).select(*spark.table(table).columns)
    # insertInto takes the mode from the session alone.
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.mode("overwrite").insertInto(table)


def plays_in_months(fact: DataFrame, months: DataFrame) -> DataFrame:
    """Plays and listeners of the months in ``months(year, month)``. Spark finds these
    months first and then reads only their folders."""
    return fact.join(months, ["year", "month"]).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def store_fact_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact stored in one folder per month; rows, first and last play of each."""
    stored = write_by_month(wh.songplays(*staged_inputs(spark, source_dir)))
    return stored.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("start_time").alias("first_start_time"),
        F.max("start_time").alias("last_start_time"),
    )


def active_listeners_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active listeners from stored daily summaries."""
    path = f"{new_run_dir(spark, 'daily_listeners')}/summaries"
    daily_summaries(build_star(spark, source_dir).fact).write.mode("append").parquet(path)
    return active_listeners(spark.read.parquet(path))


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and distinct listeners for every combination of month, hour, level and location,
    with all subtotals, as the table ``activity``. Its files are sorted by kind of subtotal,
    so that a dashboard reads little more than the rows it shows."""
    cube = activity_cube(build_star(spark, source_dir).fact)
    path = f"{new_run_dir(spark, 'dashboard')}/activity"
    write_parquet(cube.sortWithinPartitions("grouped_by", "month", "hour"), path)
    register_table(spark, DASHBOARD_DB, "activity", path)
    return spark.table(f"`{DASHBOARD_DB}`.`activity`")
