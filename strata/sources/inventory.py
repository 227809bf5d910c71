"""Inventory of the data files in an object store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import half_up_ratio

MEBIBYTE = 1024 * 1024


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, length, modificationTime)`` of every file under ``root``, at any
    depth, with ``path`` relative to ``root``. Only file metadata is read: the
    ``content`` column is never selected, so no file body is loaded."""
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    root_path = base.split(":", 1)[1] if base.startswith("file:") else base
    marker = root_path.strip("/") + "/"
    rel = F.substring_index(F.col("path"), marker, -1)
    return files.select(rel.alias("path"), "length", "modificationTime")


def source_inventory(listing: DataFrame) -> DataFrame:
    """File count, bytes and MiB (rounded to 2 places) per source -- the first
    folder of the path -- plus a grand total row whose ``source`` is null.

    Empty objects and objects with any path segment starting with '_' or '.'
    (markers, temporary and hidden files) are not data files and are skipped.
    """
    kept = listing.where(
        (F.col("length") > 0) & ~F.regexp_like(F.col("path"), F.lit(r"(^|/)[_.]"))
    ).select(F.substring_index("path", "/", 1).alias("source"), "length")
    g = kept.rollup("source").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").cast("long").alias("total_bytes")
    )
    return g.select(
        "source",
        "file_count",
        "total_bytes",
        half_up_ratio(F.col("total_bytes"), F.lit(MEBIBYTE)).alias("total_mb"),
    ).orderBy(F.col("source").isNull(), "source")


SOURCE_INVENTORY_SQL = """
WITH kept AS (
  SELECT split_part(path, '/', 1) AS source, length FROM file_listing
  WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[_.]'))
SELECT source, count(*) AS file_count, CAST(sum(length) AS BIGINT) AS total_bytes,
       ((200 * sum(length) + 1048576) // (2 * 1048576)) / 100.0 AS total_mb
FROM kept GROUP BY ROLLUP (source)
"""
