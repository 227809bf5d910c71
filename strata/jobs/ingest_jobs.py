"""Jobs that load raw JSON lines into typed tables and inventory the source
files.

Staging loads (listening logs, song records) either load every line or fail
and publish nothing. Landing loads (customers, phone and device readings)
publish the well-formed lines as the landing table and the malformed ones as
a quarantine table with their path and line number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import raw_json as rj
from strata.sources.json_types import column_types, typed_lines
from strata.sources.inventory import source_inventory as inventory
from strata.sources.sinks import register_table, write_parquet
from strata.sources.tables import new_run_dir, read_table, session_setting

STAGING_DB = "strata_staging"
LANDING_DB = "strata_landing"
SOURCES_DB = "strata_sources"
CRAWLED_DB = "strata_crawled_sources"

# Folder, table and loader of each source; a bad line stops the load of the first two.
STAGED_SOURCES = [
    (rj.LOG_PREFIX, "staging_events", rj.load_staging_events),
    (rj.SONG_PREFIX, "staging_songs", rj.load_staging_songs),
]
LANDING_SOURCES = [
    (rj.CUSTOMER_PREFIX, "customer_landing", rj.load_customer_landing),
    (rj.ACCELEROMETER_PREFIX, "accelerometer_landing", rj.load_accelerometer_landing),
    (rj.STEP_TRAINER_PREFIX, "step_trainer_landing", rj.load_step_trainer_landing),
]


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_json_lines")


def _publish(spark: SparkSession, df: DataFrame, job: str, name: str, database: str) -> DataFrame:
    path = write_parquet(df, f"{new_run_dir(spark, job)}/{name}")
    register_table(spark, database, name, path)
    return spark.table(f"`{database}`.`{name}`")


def load_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every ``log_data/`` line as a typed event; register ``staging_events``."""
    df = rj.load_staging_events(_raw(spark, source_dir))
    return _publish(spark, df, "staging", "staging_events", STAGING_DB)


def load_events_by_path_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every ``log_data/`` line through a list of JSON paths, one per column;
    register ``events_by_path``."""
    df = rj.load_events_by_paths(_raw(spark, source_dir))
    return _publish(spark, df, "staging", "events_by_path", STAGING_DB)


def load_staging_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every ``song_data/`` record; register ``staging_songs``."""
    df = rj.load_staging_songs(_raw(spark, source_dir))
    return _publish(spark, df, "staging", "staging_songs", STAGING_DB)


def _load_landing(spark: SparkSession, source_dir: str, name: str, prefix: str, loader) -> DataFrame:
    raw = _raw(spark, source_dir)
    run_dir = new_run_dir(spark, "landing")
    table = write_parquet(loader(raw, prefix), f"{run_dir}/{name}")
    bad = write_parquet(rj.quarantine(raw, prefix), f"{run_dir}/{name}_quarantine")
    register_table(spark, LANDING_DB, name, table)
    register_table(spark, LANDING_DB, f"{name}_quarantine", bad)
    return spark.table(f"`{LANDING_DB}`.`{name}`")


def load_customer_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw customer JSON lines into the typed landing table; malformed lines go to
    its quarantine table."""
    return _load_landing(
        spark, source_dir, "customer_landing", rj.CUSTOMER_PREFIX, rj.load_customer_landing
    )


def load_accelerometer_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw phone-reading JSON lines into the typed landing table, with a quarantine table."""
    return _load_landing(
        spark,
        source_dir,
        "accelerometer_landing",
        rj.ACCELEROMETER_PREFIX,
        rj.load_accelerometer_landing,
    )


def load_step_trainer_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load raw device-reading JSON lines into the typed landing table, with a quarantine table."""
    return _load_landing(
        spark,
        source_dir,
        "step_trainer_landing",
        rj.STEP_TRAINER_PREFIX,
        rj.load_step_trainer_landing,
    )


def malformed_json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines that are not exactly one JSON object, for quarantine."""
    return rj.malformed_lines(_raw(spark, source_dir))


def source_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """File count and size per source in the object-store listing, with a total."""
    return inventory(read_table(spark, source_dir, "file_listing"))


def ingest_files(spark: SparkSession, root: str, database: str = SOURCES_DB) -> DataFrame:
    """Load every JSON-lines file of the five sources under ``root`` into its typed
    table; one row per file with the rows it gave its table and the malformed lines that
    went to the table's quarantine.

    Tables are written to a new folder and registered once all are whole. A malformed log
    line or song record, or a value there that does not convert, fails the run and leaves
    the tables of the run before. A rerun replaces them. Files elsewhere are ignored."""
    run_dir = new_run_dir(spark, "sources")
    written, reports = {}, []
    for prefix, table, loader in [*STAGED_SOURCES, *LANDING_SOURCES]:
        lines = rj.raw_lines_from_files(spark, root, prefix)
        written[table] = write_parquet(loader(lines, prefix), f"{run_dir}/{table}")
        count = lines.groupBy("path").agg(F.count("line_no").alias("lines"))
        if (prefix, table, loader) in LANDING_SOURCES:
            aside = f"{table}_quarantine"
            written[aside] = write_parquet(rj.quarantine(lines, prefix), f"{run_dir}/{aside}")
            bad = spark.read.parquet(written[aside]).groupBy("path").agg(F.count("line_no").alias("bad"))
            count = count.join(bad, "path", "left")
        else:
            count = count.withColumn("bad", F.lit(0))
        bad = F.coalesce("bad", F.lit(0)).cast("long")
        reports.append(
            count.select("path", F.lit(table).alias("table_name"), (F.col("lines") - bad).alias("loaded_rows"), bad.alias("quarantined_rows"))
        )
    report = write_parquet(reduce(DataFrame.unionByName, reports), f"{run_dir}/ingested_files")
    for table, path in written.items():
        register_table(spark, database, table, path)
    return spark.read.parquet(report)


def crawl_json_types(spark: SparkSession, root: str, database: str = CRAWLED_DB) -> DataFrame:
    """Register each source under ``root`` with the types that hold the values of all its
    files; one row per table and column, with the columns whose values only fit as text.

    A later run over more files widens the tables where these need it."""
    run_dir = new_run_dir(spark, "crawled_sources")
    found = []
    for prefix, table, _ in [*STAGED_SOURCES, *LANDING_SOURCES]:
        lines = rj.raw_lines_from_files(spark, root, prefix)
        # Else a key repeated inside a value would void its line.
        with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
            types = column_types(lines).orderBy("column_name").collect()  # one row per column
        if types:
            rows = typed_lines(lines, {t.column_name: t.column_type for t in types})
            register_table(spark, database, table, write_parquet(rows, f"{run_dir}/{table}"))
        found += [(table, *t) for t in types]
    return spark.createDataFrame(found, "table_name STRING, column_name STRING, column_type STRING, conflict BOOLEAN, files BIGINT")
