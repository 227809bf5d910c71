"""Writing Parquet outputs and registering them as catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` as Snappy Parquet at ``path``, optionally partitioned."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the target schema's columns by name, cast to their declared types
    (assignment casts of an ``INSERT INTO t (cols) SELECT ...``)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_parquet(df: DataFrame, path: str, schema: StructType) -> str:
    """Append ``df`` to the Parquet table at ``path`` after casting to ``schema``."""
    cast_to_schema(df, schema).write.mode("append").option("compression", "snappy").parquet(path)
    return path


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog database when absent."""
    if spark.catalog.databaseExists(database):
        return
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def register_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Point catalog table ``database.name`` at the Parquet folder ``path``.

    A table with the same columns only changes its location, so readers find it at any
    time; one with other columns is registered anew. The table is external: neither
    touches data.
    """
    ensure_database(spark, database)
    full = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        if spark.table(full).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full)
            return f"{database}.{name}"
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return f"{database}.{name}"
