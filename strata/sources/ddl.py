"""Table definitions in the catalog: empty typed tables for a fresh warehouse
and typed external tables laid over folders of raw JSON files.

Both only write catalog metadata (and, for empty tables, an empty Parquet
folder); data is loaded by the jobs in :mod:`strata.jobs`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from strata.schemas import (
    ACCELEROMETER_DDL,
    ARTISTS_DDL,
    CUSTOMER_DDL,
    SONGPLAYS_DDL,
    SONGS_DDL,
    STAGING_EVENTS_DDL,
    STAGING_SONGS_DDL,
    STEP_TRAINER_DDL,
    TIME_DDL,
    USERS_DDL,
    struct,
)
from strata.sources.sinks import ensure_database

# The seven warehouse tables and their declared columns.
WAREHOUSE_TABLES = {
    "staging_events": STAGING_EVENTS_DDL,
    "staging_songs": STAGING_SONGS_DDL,
    "songplays": SONGPLAYS_DDL,
    "users": USERS_DDL,
    "songs": SONGS_DDL,
    "artists": ARTISTS_DDL,
    "time": TIME_DDL,
}

# The three landing tables laid over raw JSON folders.
LANDING_TABLES = {
    "customer_landing": CUSTOMER_DDL,
    "accelerometer_landing": ACCELEROMETER_DDL,
    "step_trainer_landing": STEP_TRAINER_DDL,
}


def drop_tables(spark: SparkSession, database: str, names: Iterable[str]) -> None:
    """Drop each table when present. Tables are external, so no data is removed."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def create_empty_tables(
    spark: SparkSession, database: str, root: str, tables: Mapping[str, str] = WAREHOUSE_TABLES
) -> list[str]:
    """Register each ``name -> DDL`` as an empty, typed Parquet table stored at
    ``<root>/<name>``, replacing an earlier registration of the same name.
    Returns the qualified table names."""
    ensure_database(spark, database)
    drop_tables(spark, database, tables)
    created = []
    for name, ddl in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        spark.createDataFrame([], struct(ddl)).write.mode("errorifexists").parquet(path)
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=struct(ddl))
        created.append(f"{database}.{name}")
    return created


def expose_json_folder(spark: SparkSession, database: str, name: str, path: str, ddl: str) -> str:
    """Lay a typed external table over every JSON-lines file under ``path``, at
    any folder depth, when no table of that name exists yet.

    Keys are matched to column names and values read with Spark's JSON reader,
    which turns a value it cannot read as the declared type into null. Use the
    landing loaders in :mod:`strata.sources.raw_json` when quoted numbers,
    key-case differences or malformed lines must be handled explicitly.
    """
    ensure_database(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}) USING json "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
    )
    return f"{database}.{name}"
