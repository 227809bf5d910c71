"""Gating rows by key membership in another table.

Both gates are plain joins on the gate's key column, so Spark shuffles both sides
by the key and adaptive execution can split a key that holds a large share of the
rows. Only the gate's keys travel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _gated(
    rows: DataFrame, gate: DataFrame, row_keys: str | Sequence[str], gate_keys: str | Sequence[str], how: str
) -> DataFrame:
    row_keys = [row_keys] if isinstance(row_keys, str) else list(row_keys)
    gate_keys = [gate_keys] if isinstance(gate_keys, str) else list(gate_keys)
    keys = gate.select([F.col(g).alias(f"__gk{i}") for i, g in enumerate(gate_keys)])
    equal = [rows[r] == keys[f"__gk{i}"] for i, r in enumerate(row_keys)]
    joined = rows.join(keys, reduce(lambda a, b: a & b, equal), how)
    return joined.select(*[rows[c] for c in rows.columns])


def gate_by_key(
    rows: DataFrame, gate: DataFrame, row_keys: str | Sequence[str], gate_keys: str | Sequence[str]
) -> DataFrame:
    """Rows of ``rows`` whose key equals a key of ``gate`` (null never matches),
    each repeated once per matching ``gate`` row; columns of ``rows`` only."""
    return _gated(rows, gate, row_keys, gate_keys, "inner")


def semi_gate(
    rows: DataFrame, gate: DataFrame, row_keys: str | Sequence[str], gate_keys: str | Sequence[str]
) -> DataFrame:
    """Rows of ``rows`` whose key equals at least one key of ``gate``, each kept
    once (repeats in ``rows`` keep their multiplicity)."""
    return _gated(rows, gate, row_keys, gate_keys, "left_semi")
