"""The previous row within a group, and runs of rows split by gaps, without a
per-group window.

``lag(...) OVER (PARTITION BY key ORDER BY t)`` sends every row of a key to one
task, so a key holding a large share of the rows becomes one huge task. Here
rows take a dense position in the total order (key, order, values) from
:func:`strata.operators.surrogate.with_dense_id`, whose global sort is
range-partitioned and splits a hot key across many tasks. Each row then meets
its predecessor through an equi-join on position, whose keys are unique, so
the join's shuffle is balanced whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.surrogate import with_dense_id


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "previous_",
    position: str | None = None,
) -> DataFrame:
    """``df`` plus ``<prefix><value>`` for each of ``values``: the value on the
    row before this one among rows with equal ``keys`` (nulls equal), ordered by
    ``order`` ascending with nulls first; null on each group's first row.

    With ``position``, the row's dense rank 0..n-1 in the total order (keys,
    order, values) is kept in a column of that name; a group's rows then hold
    consecutive positions.

    Rows that tie on ``keys``, ``order`` and ``values`` are interchangeable, so
    the result does not depend on how Spark orders them.
    """
    ordering = list(dict.fromkeys([*keys, *order, *values]))
    numbered = with_dense_id(df, ordering, "__pos").alias("cur")
    before = numbered.select(
        (F.col("__pos") + 1).alias("__next"),
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        *[F.col(v).alias(f"{prefix}{v}") for v in values],
    ).alias("prev")
    same_group = [F.col(f"cur.{k}").eqNullSafe(F.col(f"prev.__key{i}")) for i, k in enumerate(keys)]
    condition = reduce(lambda a, b: a & b, same_group, F.col("cur.__pos") == F.col("prev.__next"))
    joined = numbered.join(before, condition, "left")
    kept = [F.col("cur.__pos").alias(position)] if position else []
    return joined.select(
        *[F.col(f"cur.{c}") for c in df.columns],
        *[F.col(f"prev.{prefix}{v}") for v in values],
        *kept,
    )


def sessions_by_gap(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    breaks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Runs of consecutive rows of each key group, ordered by ``time`` then
    ``tiebreak``, where ``breaks(previous_time, time)`` starts a new run: one
    row per run with ``keys``, ``session_start``, ``session_end`` (first and
    last ``time``) and ``rows``.

    Rows take dense positions from :func:`with_previous`, so a group's rows are
    consecutive and a run spans the positions from one run start to the row
    before the next start. Starts are paired with the next start by rank and
    the closing row is found by position: every join is on a unique position
    or rank, so a group with a huge share of the rows spreads over many tasks,
    and no row is assigned to its run one by one.
    """
    paired = with_previous(
        df.select(*keys, time, *tiebreak), keys, [time, *tiebreak], [time], position="__pos"
    )
    previous = F.col(f"previous_{time}")
    starts = paired.where(previous.isNull() | breaks(previous, F.col(time))).select(
        *keys, F.col(time).alias("session_start"), F.col("__pos").alias("__start")
    )
    ranked = with_dense_id(starts, ["__start"], "__rank")
    following = ranked.select(
        (F.col("__rank") - 1).alias("__prev_rank"), F.col("__start").alias("__next_start")
    )
    total = paired.count()
    runs = ranked.join(following, ranked["__rank"] == following["__prev_rank"], "left").select(
        *keys,
        "session_start",
        "__start",
        (F.coalesce(F.col("__next_start"), F.lit(total)) - 1).alias("__end"),
    )
    ends = paired.select(F.col("__pos").alias("__end"), F.col(time).alias("session_end"))
    return runs.join(ends, "__end").select(
        *keys,
        "session_start",
        "session_end",
        (F.col("__end") - F.col("__start") + 1).alias("rows"),
    )
