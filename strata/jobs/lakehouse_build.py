"""Running the lakehouse zones end to end and the checks on its output.

Each zone table is a managed catalog table of Snappy Parquet files, and the next
step reads it back from storage. Spark owns the files of a managed table, so
dropping it removes its data: the five tables of an earlier run go before anything
is written. A rerun -- or a restart after a stop -- yields the same rows, and no
earlier copy with personal data stays on disk.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.lakehouse_jobs import Zones, landing
from strata.plans import lakehouse as lk
from strata.plans import quality as dq
from strata.sources.catalog import crawl_zones
from strata.sources.sinks import ensure_database, write_parquet
from strata.sources.tables import checkpointed, new_run_dir

LAKEHOUSE_DB = "strata_lakehouse"
ZONE_TABLES = [
    ("customer_trusted", "trusted"),
    ("accelerometer_trusted", "trusted"),
    ("customer_curated", "curated"),
    ("step_trainer_trusted", "trusted"),
    ("machine_learning_curated", "curated"),
]


def _write_zone_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    zone: str,
    run_dir: str | None = None,
    database: str = LAKEHOUSE_DB,
) -> DataFrame:
    """``df`` written as the managed table ``name``, or under its zone's folder of
    ``run_dir``, and read back."""
    if run_dir:
        return spark.read.parquet(write_parquet(df, f"{run_dir}/{zone}/{name}"))
    # A new catalog starts in a new folder, so files of a lost one are never in the way.
    ensure_database(spark, database, new_run_dir(spark, "lakehouse"))
    table = f"`{database}`.`{name}`"
    df.write.format("parquet").mode("overwrite").option("compression", "snappy").saveAsTable(table)
    return spark.table(table)


def publish_lakehouse(
    spark: SparkSession,
    inputs: Zones,
    database: str = LAKEHOUSE_DB,
    anonymize: bool = False,
    run_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Run the five zone steps in order, each reading the table the previous
    step wrote; returns the written tables. With ``anonymize`` the training table
    is written without the email column. With ``run_dir`` the tables are plain
    Parquet under its zone folders, and the catalog stays as it is."""
    if run_dir is None:
        for name, _zone in ZONE_TABLES:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    out: dict[str, DataFrame] = {}

    def step(name: str, zone: str, df: DataFrame) -> DataFrame:
        out[name] = _write_zone_table(spark, df, name, zone, run_dir, database)
        return out[name]

    ct = step("customer_trusted", "trusted", lk.customer_trusted(inputs.customers))
    at = step("accelerometer_trusted", "trusted", lk.accelerometer_trusted(inputs.readings, ct))
    cc = step("customer_curated", "curated", lk.customer_curated(ct, at))
    st = step("step_trainer_trusted", "trusted", lk.step_trainer_trusted(inputs.steps, cc))
    ml = lk.machine_learning_curated(at, st)
    step("machine_learning_curated", "curated", lk.anonymize(ml) if anonymize else ml)
    return out


def build_lakehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole lakehouse job; one row per zone table with its row count."""
    tables = publish_lakehouse(spark, landing(spark, source_dir))
    return dq.row_counts(tables)


def anonymized_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the lakehouse with the training table written without personal data
    (in place of the curated one) and return that table."""
    tables = publish_lakehouse(spark, landing(spark, source_dir), anonymize=True)
    return tables["machine_learning_curated"]


def purge_withdrawn_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove customers who withdrew their research consent, and all that rests on
    their records, from the five tables; one row per table with its rows before and
    after. The tables are written anew from the remaining customers, which also
    removes the files with the earlier rows."""
    inputs = landing(spark, source_dir)
    before = checkpointed(dq.row_counts(publish_lakehouse(spark, inputs)))
    remaining = replace(inputs, customers=lk.without_withdrawn(inputs.customers))
    after = dq.row_counts(publish_lakehouse(spark, remaining))
    return before.withColumnRenamed("row_count", "rows_before").join(
        after.withColumnRenamed("row_count", "rows_after"), "table_name"
    )


def zone_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered row counts of the three landing, three trusted and two curated
    tables after a lakehouse run."""
    z = landing(spark, source_dir)
    t = publish_lakehouse(spark, z)
    return dq.ordered_row_counts(
        {
            "customer_landing": z.customers,
            "accelerometer_landing": z.readings,
            "step_trainer_landing": z.steps,
            "customer_trusted": t["customer_trusted"],
            "accelerometer_trusted": t["accelerometer_trusted"],
            "step_trainer_trusted": t["step_trainer_trusted"],
            "customer_curated": t["customer_curated"],
            "machine_learning_curated": t["machine_learning_curated"],
        }
    )


def reconcile_counts(
    spark: SparkSession, source_dir: str, expected: Iterable[tuple[str, int]] | None = None
) -> DataFrame:
    """Actual zone row counts matched against caller-supplied expected counts."""
    actual = zone_row_counts(spark, source_dir).select("table_name", "row_count")
    return dq.reconcile_counts(spark, actual, expected)


def after_consent_zones(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The zone chain with phone readings restricted to after consent; every
    table written to its zone and registered under an ``_after_consent`` name."""
    z = landing(spark, source_dir)
    out: dict[str, DataFrame] = {}

    def step(name: str, zone: str, df: DataFrame) -> DataFrame:
        out[name] = _write_zone_table(spark, df, name, zone)
        return out[name]

    ct = step("customer_trusted_after_consent", "trusted", lk.customer_trusted(z.customers))
    at = step("accelerometer_after_consent", "trusted", lk.readings_after_consent(z.readings, ct))
    cc = step("customer_curated_after_consent", "curated", lk.customer_curated(ct, at))
    st = step("step_trainer_after_consent", "trusted", lk.step_trainer_trusted(z.steps, cc))
    step("machine_learning_curated_after_consent", "curated", lk.machine_learning_curated(at, st))
    return out


def machine_learning_curated_after_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training table of the after-consent chain, written with its zone tables."""
    return after_consent_zones(spark, source_dir)["machine_learning_curated_after_consent"]


def crawl_zone_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the lakehouse, then discover every zone folder's Parquet schema and
    register it in a crawled catalog schema: new folders are created, changed
    schemas updated, vanished tables marked deprecated."""
    run_dir = new_run_dir(spark, "lakehouse")
    publish_lakehouse(spark, landing(spark, source_dir), run_dir=run_dir)
    return crawl_zones(spark, run_dir, f"{LAKEHOUSE_DB}_crawled")


def _zone_job(spark: SparkSession, df: DataFrame, zone: str, name: str) -> DataFrame:
    return _write_zone_table(spark, df, name, zone)


def customer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and register the trusted customer table; return it."""
    return _zone_job(spark, landing(spark, source_dir).customer_trusted, "trusted", "customer_trusted")


def accelerometer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and register the trusted phone reading table; return it."""
    z = landing(spark, source_dir)
    return _zone_job(spark, z.accelerometer_trusted, "trusted", "accelerometer_trusted")


def customer_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and register the curated customer table; return it."""
    return _zone_job(spark, landing(spark, source_dir).customer_curated, "curated", "customer_curated")


def step_trainer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and register the trusted device reading table; return it."""
    z = landing(spark, source_dir)
    return _zone_job(spark, z.step_trainer_trusted, "trusted", "step_trainer_trusted")


def machine_learning_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and register the curated training table; return it."""
    z = landing(spark, source_dir)
    ml = lk.machine_learning_curated(z.accelerometer_trusted, z.step_trainer_trusted)
    return _zone_job(spark, ml, "curated", "machine_learning_curated")
