"""Fixity audit of web archives by Merkle trees.

Each record of an archive has a digest. Records are grouped by ranges of byte
offsets, every range is digested in order, and ranges of ranges likewise up to one
root per archive. Two replicas are compared from the roots down: only branches that
differ are opened, until the damaged records are found. Equal archives cost one
comparison, whatever their size.

Pages are digested where they lie; only digests are shuffled. A large archive
spreads over as many groups as it has ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import checkpointed

LEAF_BYTES = 1 << 18
FAN_OUT = 16


def warc_record(url: Column, payload: Column) -> Column:
    """A WARC 1.1 resource record; null parts are empty."""
    url, payload = F.coalesce(url, F.lit("")), F.coalesce(payload, F.lit(""))
    size = F.octet_length(payload).cast("string")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), size, F.lit("\r\n\r\n"),
    )
    return F.concat(head, payload, F.lit("\r\n\r\n"))


def archive_records(pages: DataFrame, key: str, url: str, payload: str, archive_bytes: int = 100_000_000) -> DataFrame:
    """``(archive, offset, length, digest)`` of the WARC record of each row, as
    written one after the other, by ``key``, into archives of about
    ``archive_bytes``. Rows that repeat a key are written in order of digest."""
    record = warc_record(F.col(url), F.col(payload))
    written = checkpointed(
        pages.select(F.col(key).alias("key"), F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    )
    archives = 1 + (written.agg(F.sum("length")).first()[0] or 0) // archive_bytes
    dealt = written.withColumn("archive", F.pmod(F.xxhash64("key"), F.lit(archives)))
    earlier = Window.partitionBy("archive").orderBy("key", "digest").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0))
    return dealt.select("archive", offset.alias("offset"), "length", "digest")


def _levels(records: DataFrame, height: int) -> list[DataFrame]:
    """Digests of all offset ranges, from records up to whole archives."""
    levels = [records.select("archive", F.col("offset").alias("node"), "digest")]
    width = LEAF_BYTES
    for _ in range(height):
        grouped = levels[-1].groupBy("archive", F.expr(f"node div {width}").alias("node"))
        ordered = F.sort_array(F.collect_list(F.struct(F.col("node").alias("part"), "digest")))
        line = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["part"], x["digest"])), "\n")
        levels.append(checkpointed(grouped.agg(F.sha2(line, 256).alias("digest"))))
        width = FAN_OUT
    return levels


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two sets of ``(archive, offset, length, digest)`` differ: one row per
    record with both lengths and ``status``: changed, missing (from the replica)
    or extra. No rows if all roots agree. An offset holds one record."""
    last = original.unionByName(replica).agg(F.max("offset")).first()[0] or 0
    height, reach = 1, LEAF_BYTES
    while reach <= last:
        height, reach = height + 1, reach * FAN_OUT
    ours, theirs = _levels(original, height), _levels(replica, height)
    opened = None
    for level in range(height, -1, -1):
        sides = []
        for nodes in (ours[level], theirs[level]):
            if opened is not None:
                width = LEAF_BYTES if level == 0 else FAN_OUT
                nodes = nodes.withColumn("above", F.expr(f"node div {width}")).join(opened, ["archive", "above"], "left_semi")
            sides.append(nodes.select("archive", "node", "digest"))
        a, b = sides[0].alias("a"), sides[1].withColumnRenamed("digest", "other").alias("b")
        differ = a.join(b, ["archive", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("other")))
        opened = checkpointed(differ.select("archive", F.col("node").alias("above"), "digest", "other"))
    status = F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    found = opened.select("archive", F.col("above").alias("offset"), status.alias("status"))
    lengths = [x.select("archive", "offset", F.col("length").alias(n)) for x, n in ((original, "length"), (replica, "replica_length"))]
    return found.join(lengths[0], ["archive", "offset"], "left").join(lengths[1], ["archive", "offset"], "left")
