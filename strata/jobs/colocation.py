"""Sensor tables stored in hash buckets of the columns they are joined on.

Both tables of a pair have equally many buckets, so Spark joins them bucket by
bucket and redistributes neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.lakehouse_jobs import landing
from strata.plans import lakehouse as lk
from strata.sources.sinks import ensure_database
from strata.sources.tables import new_run_dir

COLOCATED_DB = "strata_colocated"
WRITERS_PER_BUCKET = 4


def write_bucketed(df: DataFrame, table: str, column: str, buckets: int) -> DataFrame:
    """``df`` as the managed table ``table`` in ``buckets`` hash buckets of ``column``.

    A few tasks write each bucket, so that one frequent value is not left to one
    task, and a bucket has a few files instead of one from every task."""
    bucket = F.pmod(F.hash(column), F.lit(buckets))
    writer = F.pmod(F.xxhash64(*df.columns), F.lit(WRITERS_PER_BUCKET))
    dealt = df.repartition(buckets * WRITERS_PER_BUCKET, bucket, writer)
    dealt.write.format("parquet").mode("overwrite").bucketBy(buckets, column).saveAsTable(table)
    return df.sparkSession.table(table)


def colocate_sensor_tables(spark: SparkSession, source_dir: str, buckets: int | None = None) -> DataFrame:
    """Write the three pairs of sensor tables that are joined again and again in
    buckets of their join columns; one row per table with its column and row count.

    ``buckets`` defaults to the session's number of shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_database(spark, COLOCATED_DB, new_run_dir(spark, "colocated"))
    inputs, columns = landing(spark, source_dir), {}

    def write(name: str, column: str, df: DataFrame) -> DataFrame:
        columns[name] = column
        return write_bucketed(df, f"`{COLOCATED_DB}`.`{name}`", column, buckets)

    readings = write("accelerometer_landing", "user", inputs.readings)
    customers = write("customer_trusted", "email", inputs.customer_trusted)
    trusted = write("accelerometer_trusted", "timestamp", lk.accelerometer_trusted(readings, customers))
    steps = write("step_trainer_landing", "serialNumber", inputs.steps)
    curated = write("customer_curated", "serialNumber", lk.customer_curated(customers, trusted))
    write("step_trainer_trusted", "sensorReadingTime", lk.step_trainer_trusted(steps, curated))

    counts = None
    for name, column in columns.items():
        rows = spark.table(f"`{COLOCATED_DB}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
        one = rows.select(F.lit(name).alias("table_name"), F.lit(column).alias("join_column"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
