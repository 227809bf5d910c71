"""Scalar column expressions shared by the warehouse, lakehouse and reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    The optimizer substitutes a projected column's definition wherever the
    column is used, e.g. when it pushes a filter below the projection, so an
    expensive expression used many times in a condition would be recomputed
    for every use. Passing ``value`` through a one-element array and a lambda
    leaves a single reference to it, whatever the optimizer inlines.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def epoch_ntz() -> Column:
    """The epoch as a wall-clock timestamp. Adding epoch milliseconds to it
    gives the UTC wall-clock time regardless of the session time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds (integer or double) to a UTC wall-clock ``TIMESTAMP_NTZ``
    that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(c).cast("long"), epoch_ntz())


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def blank_to_null(c: str | Column) -> Column:
    """Text that is empty or only white space becomes null; other text is kept."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(r"^\s*$")), F.lit(None)).otherwise(c)


def text_to_number(text: Column, to_type: str) -> Column:
    """Text as ``to_type``, null if it does not convert. Numbers are digits with an
    optional sign, fraction and exponent; ``12d`` or ``NaN`` is none. Integer types also
    take whole numbers with an exponent or a zero fraction, such as ``1.5e3``."""
    if to_type.startswith(("date", "timestamp")):
        return text.try_cast(to_type)
    text = F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text)
    plain = text.try_cast(to_type)
    if to_type in ("float", "double") or to_type.startswith("decimal"):
        return plain
    exact = text.try_cast("decimal(38,6)")
    return F.coalesce(plain, F.when(exact == F.floor(exact), exact).try_cast(to_type))


def strict_number(c: str | Column, to_type: str, what: str = "value") -> Column:
    """Cast text to ``to_type``: blank text is null, and any other text that
    does not convert fails the job (whatever the session's ANSI setting)."""
    text = blank_to_null(c)
    value = text_to_number(text, to_type)
    bad = text.isNotNull() & value.isNull()
    message = F.concat(F.lit(f"cannot convert {what} to {to_type}: "), text)
    return F.when(bad, F.raise_error(message).cast(to_type)).otherwise(value)


def lenient_number(c: str | Column, to_type: str) -> Column:
    """Cast text to ``to_type``: blank or unconvertible text is null."""
    return text_to_number(blank_to_null(c), to_type)


def month_key(ts: str | Column) -> Column:
    """``year * 100 + month`` as an integer, e.g. 201811."""
    ts = _col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def weekday_text(ts: str | Column) -> Column:
    """Day of week as text, Sunday '0' through Saturday '6'."""
    return (F.dayofweek(_col(ts)) - 1).cast("string")


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday text of a timestamp."""
    ts = _col(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": weekday_text(ts),
    }


def half_up_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero, for
    non-negative integer counts.

    The rounding is done in integer arithmetic, ``(2*s*num + den) div (2*den)``
    with ``s = 10**places``, so no binary floating-point error can move a value
    across a rounding boundary.
    """
    scale = 10**places
    num, den = _col(num).cast("long"), _col(den).cast("long")
    x = num * (2 * scale) + den
    m = den * 2
    return ((x - x % m) / m) / F.lit(float(scale))
