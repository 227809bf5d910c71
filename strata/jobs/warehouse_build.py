"""Building, checking and publishing the warehouse, and the jobs that run on a
published warehouse.

A build stages both inputs, builds the fact and the four dimensions, writes
everything into a fresh run folder, checks required columns on what was
written, and only then registers the tables in the catalog. A failed build
therefore leaves the tables of the previous build registered and readable, and
a rerun replaces the registrations instead of appending: same rows, same
surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.star import staged_inputs
from strata.plans import quality as dq
from strata.plans import reports as rp
from strata.plans import warehouse as wh
from strata.schemas import SONGPLAY_COLUMNS, SONGPLAYS_DDL, struct
from strata.operators.surrogate import with_dense_id
from pyspark.errors import AnalysisException
from strata.sources.sinks import append_parquet, register_table, write_parquet
from strata.sources.tables import checkpointed, new_run_dir, read_table, session_setting

WAREHOUSE_DB = "strata_warehouse"
REPORTS_DB = "strata_reports"
PUBLISHED = ["songplays", "users", "songs", "artists", "time"]
_PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Packed rows that one task groups or joins for a table; unpacked they take up to twentyfold.
_BUILT_SIZE = "12m"
# Packed keys that one task counts.
_COUNTED_SIZE = "3m"


def write_clustered_fact(fact: DataFrame, path: str, range_partitioned: bool = False) -> DataFrame:
    """Write the fact so that every file covers its own ``start_time`` range
    and is sorted within, then return the table read back.

    Rows are range-partitioned by ``start_time`` (adaptive execution may merge
    neighbouring ranges, never interleave them) and sorted per partition. A
    fact straight from :func:`strata.plans.warehouse.songplays` is already
    range-partitioned in ``start_time`` order by its key assignment; pass
    ``range_partitioned=True`` to skip the second shuffle."""
    spark = fact.sparkSession
    if not range_partitioned:
        fact = fact.repartitionByRange("start_time")
    clustered = fact.sortWithinPartitions("start_time", "songplay_id")
    write_parquet(clustered, path)
    return spark.read.parquet(path)


def build_tables(spark: SparkSession, listen_events: DataFrame, song_catalog: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """Stage, build and write all seven warehouse tables under ``run_dir``;
    returns them read back from storage (nothing is registered yet)."""
    paths = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        paths[name] = write_parquet(df, f"{run_dir}/{name}")
        return spark.read.parquet(paths[name])

    events = keep("staging_events", wh.stage_events(listen_events))
    songs = keep("staging_songs", wh.stage_songs(song_catalog))
    fact = write_clustered_fact(
        wh.songplays(events, songs), f"{run_dir}/songplays", range_partitioned=True
    )
    return {
        "staging_events": events,
        "staging_songs": songs,
        "songplays": fact,
        "users": keep("users", wh.users_dimension(events)),
        "songs": keep("songs", wh.songs_dimension(songs)),
        "artists": keep("artists", wh.artists_dimension(songs)),
        "time": keep("time", wh.time_dimension(fact)),
    }


def publish_warehouse(
    spark: SparkSession,
    listen_events: DataFrame,
    song_catalog: DataFrame,
    database: str = WAREHOUSE_DB,
) -> dict[str, DataFrame]:
    """Build, check and register the warehouse; returns the registered tables.

    Raises :class:`strata.plans.quality.RequiredColumnsError` before anything
    is registered when a required column holds a null."""
    run_dir = new_run_dir(spark, "warehouse")
    with session_setting(spark, _PART_SIZE, _BUILT_SIZE):
        tables = build_tables(spark, listen_events, song_catalog, run_dir)
    dq.assert_no_nulls(dq.null_counts({n: tables[n] for n in PUBLISHED}))
    for name in tables:
        register_table(spark, database, name, f"{run_dir}/{name}")
    return {name: spark.table(f"`{database}`.`{name}`") for name in tables}


def _published(spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DB) -> dict[str, DataFrame]:
    return publish_warehouse(
        spark,
        read_table(spark, source_dir, "listen_events"),
        read_table(spark, source_dir, "song_catalog"),
        database,
    )


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole warehouse load; one row per published table with its row count."""
    tables = _published(spark, source_dir)
    return dq.row_counts({n: tables[n] for n in PUBLISHED})


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of all seven warehouse tables after a load."""
    return dq.row_counts(_published(spark, source_dir))


def catalog_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row counts of the tables registered in the warehouse schema."""
    _published(spark, source_dir)
    return dq.catalog_row_counts(spark, WAREHOUSE_DB)


def _built_in_memory(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    events, songs = staged_inputs(spark, source_dir)
    fact = wh.songplays(events, songs)
    return {
        "songplays": fact,
        "users": wh.users_dimension(events),
        "songs": wh.songs_dimension(songs),
        "artists": wh.artists_dimension(songs),
        "time": wh.time_dimension(fact),
    }


def required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of every required column of the five tables as built.
    Fails (raises) when any count is above zero -- the same gate that stops a
    publish."""
    report = counted_in_small_parts(dq.null_counts(_built_in_memory(spark, source_dir)))
    dq.assert_no_nulls(report)
    return report


def counted_in_small_parts(report: DataFrame) -> DataFrame:
    """A short ``report`` that counts many keys, computed at once. Keys without gaps pack
    so tightly that parts of the usual size would need gigabytes to count."""
    with session_setting(report.sparkSession, _PART_SIZE, _COUNTED_SIZE):
        return checkpointed(report)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values on more than one row, per warehouse table; never fails."""
    return counted_in_small_parts(dq.duplicate_keys(_built_in_memory(spark, source_dir)))


def cluster_fact_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact, write it clustered by ``start_time`` as the published
    fact table, and return it read back."""
    events, songs = staged_inputs(spark, source_dir)
    path = f"{new_run_dir(spark, 'clustered_fact')}/songplays"
    write_clustered_fact(wh.songplays(events, songs), path, range_partitioned=True)
    register_table(spark, WAREHOUSE_DB, "songplays", path)
    return spark.table(f"`{WAREHOUSE_DB}`.`songplays`")


REPORTS = {
    "top_songs": lambda t: rp.top_songs(t["songplays"], t["songs"], t["artists"]),
    "hourly_activity": lambda t: rp.hourly_activity(t["songplays"]),
    "monthly_growth": lambda t: rp.monthly_growth(t["songplays"]),
    "top_artists_by_location": lambda t: rp.top_artists_by_location(t["songplays"], t["artists"]),
    "engagement_by_level": lambda t: rp.engagement_by_level(t["songplays"], t["users"]),
    "weekend_split": lambda t: rp.weekend_split(t["songplays"]),
    "demographics": lambda t: rp.demographics(t["songplays"], t["users"]),
    "listening_geography": lambda t: rp.listening_geography(t["songplays"]),
    "duration_preference": lambda t: rp.duration_preference(t["songplays"], t["songs"]),
    "cohort_retention": lambda t: rp.cohort_retention(t["songplays"]),
    "peak_hours": lambda t: rp.peak_hours(t["songplays"]),
    "top_sessions": lambda t: rp.top_sessions(t["songplays"], t["users"]),
}


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse once, then compute the twelve reports from the
    published tables and publish each as its own table. One row per report
    with its row count."""
    tables = _published(spark, source_dir)
    run_dir = new_run_dir(spark, "reports")
    written = {}
    for name, report in REPORTS.items():
        with session_setting(spark, _PART_SIZE, _BUILT_SIZE):
            path = write_parquet(report(tables), f"{run_dir}/{name}")
        register_table(spark, REPORTS_DB, name, path)
        written[name] = spark.table(f"`{REPORTS_DB}`.`{name}`")
    return dq.row_counts(written).select(F.col("table_name").alias("report_name"), "row_count")


def append_songplays_batch(
    spark: SparkSession, table_path: str, staged_events: DataFrame, staged_songs: DataFrame
) -> int:
    """Append one batch of events to the fact at ``table_path``: the batch's
    distinct matched plays get ids continuing after the rows already in the
    table (earlier batches keep their rows and ids). Returns rows appended.

    Batches must not share plays (e.g. one batch per calendar month)."""
    try:
        start = spark.read.parquet(table_path).count()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        start = 0
    rows = wh.matched_plays(staged_events, staged_songs)
    numbered = with_dense_id(rows, SONGPLAY_COLUMNS, "songplay_id", start, distinct=True)
    append_parquet(numbered, table_path, struct(SONGPLAYS_DDL))
    return spark.read.parquet(table_path).count() - start
