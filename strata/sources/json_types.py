"""Finding the column types that hold every value of JSON lines whose files disagree.

A column is a top-level key, whatever its case. Its type is the narrowest that holds all
its values: whole numbers of 32 or 64 bits, other numbers, true and false, or text. Values
of different kinds, and objects and arrays, only fit as text and are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import STRICT, json_object_or_null


def column_types(lines: DataFrame) -> DataFrame:
    """``(column_name, column_type, conflict, files)`` for the keys in ``lines(path,
    line)``; ``files`` have a value in the column. Lines that are not exactly one JSON
    object do not count. Spark adds up what each task has seen of a column, so a row per
    column and file is the most that is shuffled."""
    objects = lines.where(json_object_or_null("line").isNotNull())
    values = F.explode(F.from_json("line", "map<string,variant>", STRICT)).alias("key", "value")
    values = objects.select("path", values).select("path", F.lower("key").alias("column_name"), "value")
    kind = F.schema_of_variant("value")
    whole = F.when(kind == "BIGINT", F.try_variant_get("value", "$", "bigint"))
    seen = {
        "text": kind == "STRING",
        "truth": kind == "BOOLEAN",
        "number": kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"),
        "nested": kind.rlike("^(OBJECT|ARRAY)"),
        "fraction": kind.rlike("^(DOUBLE|FLOAT|DECIMAL)"),
        "long": F.coalesce(whole != whole.try_cast("int"), whole.isNotNull() & whole.try_cast("int").isNull()),
    }
    by_file = values.groupBy("column_name", "path").agg(*[F.max(F.coalesce(c, F.lit(False))).alias(n) for n, c in seen.items()])
    any_value = F.col("text") | F.col("truth") | F.col("number") | F.col("nested")
    found = by_file.groupBy("column_name").agg(*[F.max(n).alias(n) for n in seen], F.count_if(any_value).alias("files"))
    kinds = sum((F.col(n).cast("int") for n in ("text", "truth", "number")), F.lit(0))
    conflict = F.col("nested") | (kinds > 1)
    narrowest = (
        F.when(conflict | F.col("text"), "STRING")
        .when(F.col("truth"), "BOOLEAN")
        .when(F.col("fraction"), "DOUBLE")
        .when(F.col("long"), "BIGINT")
        .when(F.col("number"), "INT")
        .otherwise("STRING")
    )
    return found.select("column_name", narrowest.alias("column_type"), conflict.alias("conflict"), "files")


def typed_lines(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """The JSON objects in ``lines(line)`` with the columns ``types`` (name to type)."""

    def value(name: str) -> Column:
        same = F.map_filter("object", lambda key, value: (F.lower(key) == name) & value.isNotNull())
        return F.get(F.map_values(same), F.lit(0)).cast(types[name]).alias(name)

    objects = lines.select(json_object_or_null("line").alias("object")).where("object IS NOT NULL")
    return objects.select(*[value(name) for name in types])
