"""Relational building blocks that Spark has no single built-in for."""

from strata.operators.components import components_of_pairs, connected_components
from strata.operators.gating import gate_by_key, semi_gate
from strata.operators.ordering import sessions_by_gap, with_previous
from strata.operators.similar_text import near_text_pairs
from strata.operators.surrogate import with_dense_id

__all__ = [
    "components_of_pairs",
    "connected_components",
    "gate_by_key",
    "near_text_pairs",
    "semi_gate",
    "sessions_by_gap",
    "with_dense_id",
    "with_previous",
]
