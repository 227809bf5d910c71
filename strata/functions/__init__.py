"""Column-level helpers built only from ``pyspark.sql.functions`` so every
expression stays inside whole-stage code generation."""

from strata.functions.columns import (
    blank_to_null,
    calendar_parts,
    epoch_ms_to_timestamp,
    half_up_ratio,
    lenient_number,
    minutes_between,
    month_key,
    strict_number,
    weekday_text,
)
from strata.functions.json import json_object_or_null, top_level_text

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "half_up_ratio",
    "lenient_number",
    "json_object_or_null",
    "minutes_between",
    "month_key",
    "strict_number",
    "top_level_text",
    "weekday_text",
]
