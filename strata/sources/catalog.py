"""Discovering Parquet folders and keeping catalog tables in step with them.

A zone root holds one folder per table (``<zone>/<table>/part-*.parquet``).
Crawling lists the data files with a metadata-only scan, reads each folder's
merged Parquet schema, and reconciles the catalog: new folders become tables,
tables whose schema or location changed are re-registered, and tables whose
folder vanished are kept but marked ``deprecated``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.inventory import list_files
from strata.sources.sinks import ensure_database, register_table

CRAWL_DDL = "table_name STRING, zone STRING, location STRING, column_count INT, action STRING"


def table_folders(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(zone, table)`` for every folder two levels under ``root`` holding
    Parquet data files (marker, temporary and hidden files ignored). The
    listing is distributed; only the distinct folder names -- one per table --
    reach the driver."""
    files = list_files(spark, root).where(
        F.col("path").endswith(".parquet") & ~F.regexp_like("path", F.lit(r"(^|/)[_.]"))
    )
    folders = files.select(F.substring_index("path", "/", 2).alias("folder")).distinct()
    out = []
    for row in folders.collect():
        parts = row.folder.split("/")
        if len(parts) == 2:
            out.append((parts[0], parts[1]))
    return sorted(out)


def _set_properties(spark: SparkSession, full: str, props: dict[str, str]) -> None:
    body = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ({body})")


def crawl_zones(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Register every table folder under ``root`` in ``database`` and report
    what changed: ``created``, ``updated`` (schema or location), ``unchanged``
    or ``deprecated`` (registered, but its folder is gone)."""
    ensure_database(spark, database)
    base = root.rstrip("/")
    existing = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}
    results = []
    found = set()
    for zone, name in table_folders(spark, base):
        found.add(name)
        path = f"{base}/{zone}/{name}"
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        full = f"`{database}`.`{name}`"
        if name not in existing:
            action = "created"
        else:
            current = spark.table(full)
            location = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'")
            loc = [r.data_type for r in location.collect()]
            same_place = bool(loc) and loc[0].rstrip("/").endswith(path.split(":", 1)[-1].rstrip("/"))
            action = "unchanged" if current.schema == schema and same_place else "updated"
        if action != "unchanged":
            register_table(spark, database, name, path)
        _set_properties(spark, full, {"zone": zone, "deprecated": "false"})
        results.append((name, zone, path, len(schema.fields), action))
    for name in sorted(existing - found):
        full = f"`{database}`.`{name}`"
        _set_properties(spark, full, {"deprecated": "true"})
        results.append((name, None, None, len(spark.table(full).schema.fields), "deprecated"))
    return spark.createDataFrame(results, CRAWL_DDL)
