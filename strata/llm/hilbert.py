"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into a few ranges that hold about equally many rows. The
cell that a row's ranges make up has a place on a Hilbert curve, which visits
neighbouring cells one after the other. Shards are runs of that order, so each
covers a compact block of every column at once, and a reader that filters on
any of them skips most files by their minimum and maximum.

Only ids and metadata are sorted, never texts. The order is numbered without a
single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.operators import with_dense_id
from strata.sources.tables import checkpointed, read_table


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """For each orientation of the curve and each half-space corner: the corner's
    place along the curve, and the orientation of the curve inside it."""
    corners = 1 << dims

    def turn(value: int, by: int) -> int:
        by %= dims
        return (value << by | value >> (dims - by)) & (corners - 1)

    places, inner = [], []
    for state in range(corners * dims):
        entry, axis = divmod(state, dims)
        for corner in range(corners):
            gray = turn(corner ^ entry, dims - (axis + 1) % dims)
            place = next(i for i in range(corners) if i ^ i >> 1 == gray)
            even = max(0, (place - 1) // 2 * 2)
            odd = place if place % 2 else place - 1
            ones = (~odd & odd + 1).bit_length() - 1 if place else 0
            places.append(place)
            inner.append((entry ^ turn(even ^ even >> 1, axis + 1)) * dims + (axis + ones + 1) % dims)
    return places, inner


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell with coordinates 0 to ``2**bits - 1``."""
    dims = len(coordinates)
    places, inner = (F.lit(table) for table in curve_steps(dims))

    def deeper(found: Column, level: Column) -> Column:
        corner = sum(
            (F.call_function("shiftright", c.cast("int"), level).bitwiseAND(F.lit(1)) * (1 << i))
            for i, c in enumerate(coordinates)
        )
        at = found["state"] * (1 << dims) + corner
        return F.struct(
            (found["index"] * (1 << dims) + F.get(places, at)).cast("long").alias("index"),
            F.get(inner, at).cast("int").alias("state"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, deeper)["index"]


def _with_range(df: DataFrame, column: str, name: str, bits: int) -> DataFrame:
    """``df`` with the number of the range, of ``2**bits``, that ``column`` falls in;
    null is in the first. Numbers are cut at quantiles, other values by the
    running share of each distinct value."""
    ranges = 1 << bits
    if isinstance(df.schema[column].dataType, NumericType):
        shares = [i / ranges for i in range(1, ranges)]
        cuts = df.select(F.percentile_approx(column, shares)).first()[0] or []
        inside = F.size(F.filter(F.lit([float(c) for c in cuts]), lambda cut: cut < F.col(column))) if cuts else F.lit(0)
        return df.withColumn(name, F.when(F.col(column).isNull(), 0).otherwise(inside))
    values = df.groupBy(F.col(column).alias("__value")).count()
    earlier = Window.orderBy(F.col("__value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.sum("count").over(earlier), F.lit(0)) / F.sum("count").over(Window.partitionBy())
    values = values.select("__value", F.floor(share * ranges).cast("int").alias(name))
    return df.join(values, F.col(column).eqNullSafe(F.col("__value"))).drop("__value")


def hilbert_shards(df: DataFrame, key: str, columns: Sequence[str], shards: int, bits: int = 5) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's place in
    its shard, from 0), in place of earlier columns of these names. Rows are in
    the order of the Hilbert curve over ``columns``, ties by all columns from
    ``key`` on, and shards differ by one row at most. Nulls count as lowest.
    Columns that are not numbers should have few distinct values.
    """
    df = checkpointed(df.drop("shard", "slot"))
    names = [f"__range{i}" for i in range(len(columns))]
    ranged = df
    for column, name in zip(columns, names, strict=True):
        ranged = _with_range(ranged, column, name, bits)
    curve = ranged.withColumn("__curve", hilbert_index([F.col(n) for n in names], bits)).drop(*names)
    order = ["__curve", key, *(c for c in df.columns if c != key)]
    placed = with_dense_id(curve, order, "__place").drop("__curve")
    rows = F.lit(df.count())
    shard = F.floor(F.col("__place") * shards / rows).cast("int")
    first = F.ceil(F.col("shard") * rows / shards)
    return placed.withColumn("shard", shard).withColumn("slot", F.col("__place") - first).drop("__place")


def write_shards(rows: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` as Parquet under ``path`` with one folder per shard, rows by
    slot; ``shards`` is a result of :func:`hilbert_shards`, with unique ``key``."""
    placed = rows.drop("shard", "slot").join(shards.select(key, "shard", "slot"), key)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row counts along a Hilbert
    curve over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return hilbert_shards(docs, "doc_id", ["lang", "source", "size"], 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
