"""JSON line helpers: strict "exactly one object" detection and key lookup.

Spark's JSON parser stops after the first complete value, so ``{"a": 1} junk``
parses as ``{"a": 1}``. To accept a line only when it is exactly one JSON
object, the line is parsed as the first element of a two-element array whose
second element is a sentinel derived from the line's own hash. The sentinel
comes back in second place only when the parser consumed the whole line as one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.columns import bind


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# What JSON itself allows, without the parser's usual extras.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object_or_null(line: str | Column) -> Column:
    """``MAP<STRING, STRING>`` of the top-level keys of ``line`` when the line,
    ignoring surrounding white space, is exactly one JSON object; else null.

    Values keep their JSON text: numbers as written, strings unquoted, nested
    objects and arrays as JSON text, JSON null as null. Of a repeated key, one of
    the values counts.
    """

    def parsed(line: Column) -> Column:
        sentinel = F.xxhash64(line).cast("string")
        wrapped = F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]'))

        def alone(parts: Column) -> Column:
            return (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == sentinel)

        whole = line.rlike(r"^\s*\{") & bind(F.from_json(wrapped, "array<string>", STRICT), alone)
        values = F.from_json(line, "map<string,string>", STRICT)
        return F.when(whole, F.transform_values(values, lambda key, value: _as_written(line, key, value)))

    return bind(_col(line), parsed)


def _as_written(line: Column, key: Column, value: Column) -> Column:
    """A fraction as the line has it: the parser turns 1.10 into 1.1."""
    pattern = F.concat(F.lit(r'"\Q'), key, F.lit(r'\E"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    written = F.regexp_substr(line, pattern)
    number = F.regexp_extract(written, r"(-?[0-9][0-9.eE+-]*)$", 1)
    same = number.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$") & same, number).otherwise(value)


def top_level_text(obj: str | Column, key: str, ignore_case: bool = False) -> Column:
    """Text of top-level ``key`` in a map from :func:`json_object_or_null`.

    With ``ignore_case`` an exact-case key wins when present (even if its value
    is null); otherwise the first key equal to ``key`` without regard to case.
    """
    obj = _col(obj)
    exact = F.try_element_at(obj, F.lit(key))
    if not ignore_case:
        return F.when(F.map_contains_key(obj, F.lit(key)), exact)
    folded = F.map_filter(obj, lambda k, _v: F.lower(k) == F.lit(key.lower()))
    return F.when(F.map_contains_key(obj, F.lit(key)), exact).otherwise(
        F.try_element_at(F.map_values(folded), F.lit(1))
    )
