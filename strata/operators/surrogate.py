"""Dense surrogate keys 0..n-1 that are the same on every rerun.

A global ``row_number()`` over an unpartitioned window runs in one task and
does not scale. Instead rows are range-partitioned by the full ordering key
(hot values of a leading column are split across partitions by the remaining
columns), each row takes ``monotonically_increasing_id()`` (partition index in
the high bits, position within the partition in the low bits), and the result
is checkpointed so that every later use sees the same partitions. The per-
partition row counts form a table with one row per partition -- bounded by the
number of shuffle partitions, not by the data -- so its running total is
cheap and safe to broadcast. ``id = offset[partition] + position``.

Because the ordering key is total (rows are distinct on it), the id of a row
is its rank in that order, independent of how Spark chose the partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import checkpointed, session_setting

_POSITION_BITS = 33  # low bits of monotonically_increasing_id hold the position
# Sorted rows compress up to twentyfold, and a task holds its partition unpacked.
_PARTITION_SIZE = "12m"


def with_dense_id(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    start: int | Column = 0,
    distinct: bool = False,
) -> DataFrame:
    """``df`` with ``id_col`` = ``start`` + rank of the row in ``order_by``.

    ``order_by`` must order the rows totally (e.g. all columns of a distinct
    frame) for the assignment to be reproducible. With ``distinct``, repeated
    rows are dropped first; ``order_by`` must then name all of ``df``'s
    columns. The rows are range-partitioned on ``order_by`` before the
    deduplication, which that partitioning already satisfies, so dropping
    repeats costs no shuffle of its own.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if distinct:
        df = df.repartitionByRange(*order).distinct()
    ordered = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    with session_setting(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _PARTITION_SIZE):
        ordered = checkpointed(ordered)
    part = F.shiftright(F.col("__mid"), _POSITION_BITS)
    position = F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__part", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ordered.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    value = (start_col + F.col("__offset") + position).cast("long")
    cols = [F.col(c) for c in df.columns]
    return numbered.select(value.alias(id_col), *cols)
