"""Loading raw JSON lines into typed tables.

Input is one row per line of a source file: ``(path, line_no, line)``, where
the first folder of ``path`` names the source (``log_data/...``,
``song_data/...``, ``customer/landing/...``). :func:`raw_lines_from_files`
produces that shape from real files.

Two loading disciplines:

* **Staging loads** (listening logs, song records) are all-or-nothing: keys
  match column names exactly, and one line that is not a JSON object or one
  non-blank value that does not convert fails the whole load.
* **Landing loads** (customers, phone and device readings) match keys without
  regard to case (an exact-case key wins) and set malformed lines aside in a
  quarantine instead of failing.

Each line is parsed once (``try_parse_json``) into a map of top-level keys;
every column is then a JVM-side expression over that map.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import (
    bind,
    blank_to_null,
    epoch_ms_to_timestamp,
    lenient_number,
    strict_number,
    text_to_number,
)
from strata.functions.json import json_object_or_null, top_level_text
from strata.schemas import (
    ACCELEROMETER_DDL,
    CUSTOMER_DDL,
    STAGING_EVENTS_DDL,
    STAGING_SONGS_DDL,
    STEP_TRAINER_DDL,
    struct,
)

# Where the log keeps each column of EVENTS_BY_PATH_DDL, in the same order.
EVENT_PATHS = [f"$.{column.split()[0]}" for column in STAGING_EVENTS_DDL.split(", ")]
EVENTS_BY_PATH_DDL = (
    "artist STRING, auth STRING, first_name STRING, gender STRING, item_in_session INT, "
    "last_name STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration DOUBLE, session_id INT, song STRING, status INT, "
    "start_time TIMESTAMP_NTZ, user_agent STRING, user_id INT"
)

# Path prefixes of each raw source.
LOG_PREFIX = "log_data/"
SONG_PREFIX = "song_data/"
CUSTOMER_PREFIX = "customer/landing/"
ACCELEROMETER_PREFIX = "accelerometer/landing/"
STEP_TRAINER_PREFIX = "step_trainer/landing/"


def raw_lines_from_files(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """``(path, line_no, line)`` for every line of every file under ``root``, or under
    its ``folder`` if given, at any folder depth; ``path`` is relative to ``root`` and
    lines count from 1. A missing folder has no lines.

    Several tasks read a large file, each its own blocks. A line's place in its block
    comes from the order in which the task reads it. One row per block, with its number
    of lines, then tells how many lines come before a block in the same file.
    """
    base = root.rstrip("/")
    try:
        texts = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(f"{base}/{folder}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path STRING, line_no INT, line STRING")
    lines = (
        texts.select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.regexp_replace("value", r"\r$", "").alias("line"),
        )
    )
    blocks = lines.groupBy("uri", "block").agg(F.min("row").alias("first"), F.count("row").alias("n"))
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # The file URI ends with "<root path>/<relative path>", percent-encoded.
    root_path = base.split(":", 1)[1] if base.startswith("file:") else base
    pattern = _regex_escape(root_path.strip("/")) + "/(.*)$"
    uri = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    number = F.col("row") - F.col("first") + F.col("before") + 1
    return lines.join(blocks, ["uri", "block"]).select(
        F.regexp_extract(uri, pattern, 1).alias("path"), number.cast("int").alias("line_no"), "line"
    )


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def source_lines(raw: DataFrame, prefix: str) -> DataFrame:
    """Raw lines of one source (``path`` starting with ``prefix``)."""
    return raw.where(F.col("path").startswith(prefix))


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, with their source (the path
    text before the first '/')."""
    return raw.where(json_object_or_null("line").isNull()).select(
        "path", "line_no", F.substring_index("path", "/", 1).alias("source")
    )


def text_at(obj: Column, path: str) -> Column:
    """Text at a path such as ``$.user.id`` or ``$['user']['id']`` of a parsed line."""
    keys = [a or b for a, b in re.findall(r"\.([^.\[]+)|\['([^']+)'\]", path)]
    if not keys:
        raise ValueError(f"not a path to a key: {path!r}")
    text = top_level_text(obj, keys[0])
    if len(keys) == 1:
        return text
    below = "$" + "".join(f"['{key}']" for key in keys[1:])
    return F.try_variant_get(F.try_parse_json(text), below, "string")


def _checked(lines: DataFrame, ddl: str, paths: Mapping[str, str] | None = None) -> DataFrame:
    """Lines parsed to ``obj``; the job fails on the first line that is not one
    JSON object or whose non-blank value for a numeric column does not convert.
    The checks sit in a filter, which is never pruned, so they run even for a
    bare ``count()``."""
    where = F.concat(F.col("path"), F.lit(":"), F.col("line_no").cast("string"))
    parsed = lines.select("path", "line_no", json_object_or_null("line").alias("obj"))

    def failure(obj: Column) -> Column:
        bad_value = F.lit(False)
        for field in struct(ddl).fields:
            dtype = field.dataType.simpleString().replace("timestamp_ntz", "long")  # epoch ms
            if dtype == "string":
                continue
            found = text_at(obj, paths[field.name]) if paths else top_level_text(obj, field.name)
            text = blank_to_null(found)
            bad_value = bad_value | (text.isNotNull() & text_to_number(text, dtype).isNull())
        return (
            F.when(obj.isNull(), F.raise_error(F.concat(F.lit("malformed JSON line "), where)))
            .when(bad_value, F.raise_error(F.concat(F.lit("value does not convert at "), where)))
            .otherwise(F.lit(True))
        )

    # The filter is pushed below the parse; bind keeps it to one parse per line.
    return parsed.where(bind(F.col("obj"), failure))


def _typed(
    obj: Column,
    ddl: str,
    *,
    ignore_case: bool,
    strict: bool,
    epoch_ts: set[str],
    paths: Mapping[str, str] | None = None,
) -> list[Column]:
    cols = []
    for field in struct(ddl).fields:
        name, dtype = field.name, field.dataType.simpleString()
        text = text_at(obj, paths[name]) if paths else top_level_text(obj, name, ignore_case=ignore_case)
        if name in epoch_ts:
            number = strict_number(text, "long", name) if strict else lenient_number(text, "long")
            value = epoch_ms_to_timestamp(number)
        elif dtype == "string":
            value = text
        elif strict:
            value = strict_number(text, dtype, name)
        else:
            value = lenient_number(text, dtype)
        cols.append(value.cast(field.dataType).alias(name))
    return cols


def load_staging_events(raw: DataFrame, prefix: str = LOG_PREFIX) -> DataFrame:
    """Log events in the staging schema; ``ts`` epoch ms becomes a UTC
    wall-clock timestamp. Fails on any malformed line or bad value."""
    checked = _checked(source_lines(raw, prefix), STAGING_EVENTS_DDL)
    return checked.select(
        *_typed(F.col("obj"), STAGING_EVENTS_DDL, ignore_case=False, strict=True, epoch_ts={"ts"})
    )


def load_events_by_paths(
    raw: DataFrame, paths: Sequence[str] = EVENT_PATHS, columns: str = EVENTS_BY_PATH_DDL, prefix: str = LOG_PREFIX
) -> DataFrame:
    """Log events whose keys need not be named like the columns: path i fills column
    i. A path that finds nothing gives null, and a ``TIMESTAMP_NTZ`` column takes
    epoch ms. Fails on any malformed line or bad value."""
    fields = struct(columns).fields
    if len(paths) != len(fields):
        raise ValueError(f"{len(paths)} paths for {len(fields)} columns")
    found = {field.name: path for field, path in zip(fields, paths)}
    times = {f.name for f in fields if f.dataType.simpleString() == "timestamp_ntz"}
    checked = _checked(source_lines(raw, prefix), columns, found)
    return checked.select(
        *_typed(F.col("obj"), columns, ignore_case=False, strict=True, epoch_ts=times, paths=found)
    )


def load_staging_songs(raw: DataFrame, prefix: str = SONG_PREFIX) -> DataFrame:
    """Song records in the staging schema. Fails on any malformed line or bad value."""
    checked = _checked(source_lines(raw, prefix), STAGING_SONGS_DDL)
    return checked.select(
        *_typed(F.col("obj"), STAGING_SONGS_DDL, ignore_case=False, strict=True, epoch_ts=set())
    )


def _landing(raw: DataFrame, prefix: str, ddl: str) -> DataFrame:
    lines = source_lines(raw, prefix).select(json_object_or_null("line").alias("obj"))
    return lines.where(F.col("obj").isNotNull()).select(
        *_typed(F.col("obj"), ddl, ignore_case=True, strict=False, epoch_ts=set())
    )


def load_customer_landing(raw: DataFrame, prefix: str = CUSTOMER_PREFIX) -> DataFrame:
    """Customer records from well-formed lines (malformed ones are skipped;
    see :func:`quarantine`)."""
    return _landing(raw, prefix, CUSTOMER_DDL)


def load_accelerometer_landing(raw: DataFrame, prefix: str = ACCELEROMETER_PREFIX) -> DataFrame:
    """Phone readings from well-formed lines; ``timeStamp`` fills ``timestamp``."""
    return _landing(raw, prefix, ACCELEROMETER_DDL)


def load_step_trainer_landing(raw: DataFrame, prefix: str = STEP_TRAINER_PREFIX) -> DataFrame:
    """Device readings from well-formed lines."""
    return _landing(raw, prefix, STEP_TRAINER_DDL)


def quarantine(raw: DataFrame, prefix: str) -> DataFrame:
    """Malformed lines of one source, with path and line number."""
    return malformed_lines(source_lines(raw, prefix))


# ---------------------------------------------------------------- DuckDB SQL stating each result
# DuckDB SQL over raw_json_lines. DuckDB's json_valid() is strict about
# trailing text, which makes it an independent check of the sentinel parse.

MALFORMED_JSON_LINES_SQL = """
SELECT path, line_no, split_part(path, '/', 1) AS source
FROM raw_json_lines
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)
"""


def _landing_sql(prefix: str, columns: list[tuple[str, str]]) -> str:
    # Case-insensitive lookup: the exact key if present, else any key whose
    # lower-case form matches.
    exprs = []
    for name, typ in columns:
        exact = f"json_extract_string(line, '$.\"{name}\"')"
        folded = (
            f"(SELECT json_extract_string(line, '$.\"' || k || '\"') FROM "
            f"(SELECT unnest(json_keys(line)) AS k) WHERE lower(k) = '{name.lower()}' LIMIT 1)"
        )
        text = f"CASE WHEN list_contains(json_keys(line), '{name}') THEN {exact} ELSE {folded} END"
        if typ == "VARCHAR":
            exprs.append(f"{text} AS {name}")
        else:
            exprs.append(f"TRY_CAST(NULLIF(trim({text}), '') AS {typ}) AS {name}")
    return (
        f"SELECT {', '.join(exprs)} FROM raw_json_lines "
        f"WHERE starts_with(path, '{prefix}') "
        f"AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false)"
    )


LOAD_CUSTOMER_LANDING_SQL = _landing_sql(
    CUSTOMER_PREFIX,
    [
        ("customerName", "VARCHAR"),
        ("email", "VARCHAR"),
        ("phone", "VARCHAR"),
        ("birthDay", "DATE"),
        ("serialNumber", "VARCHAR"),
        ("registrationDate", "BIGINT"),
        ("lastUpdateDate", "BIGINT"),
        ("shareWithResearchAsOfDate", "BIGINT"),
        ("shareWithPublicAsOfDate", "BIGINT"),
        ("shareWithFriendsAsOfDate", "BIGINT"),
    ],
)
LOAD_ACCELEROMETER_LANDING_SQL = _landing_sql(
    ACCELEROMETER_PREFIX,
    [("user", "VARCHAR"), ("timestamp", "BIGINT"), ("x", "FLOAT"), ("y", "FLOAT"), ("z", "FLOAT")],
)
LOAD_STEP_TRAINER_LANDING_SQL = _landing_sql(
    STEP_TRAINER_PREFIX,
    [("sensorReadingTime", "BIGINT"), ("serialNumber", "VARCHAR"), ("distanceFromObject", "INTEGER")],
)


def _staging_sql(prefix: str, columns: list[tuple[str, str]], epoch_ts: str | None = None) -> str:
    exprs = []
    for name, typ in columns:
        text = f"json_extract_string(line, '$.\"{name}\"')"
        if typ == "VARCHAR":
            exprs.append(f"{text} AS {name}")
        elif name == epoch_ts:
            exprs.append(f"epoch_ms(CAST(NULLIF(trim({text}), '') AS BIGINT)) AS {name}")
        else:
            exprs.append(f"CAST(NULLIF(trim({text}), '') AS {typ}) AS {name}")
    return f"SELECT {', '.join(exprs)} FROM raw_json_lines WHERE starts_with(path, '{prefix}')"


LOAD_STAGING_EVENTS_SQL = _staging_sql(
    LOG_PREFIX,
    [
        ("artist", "VARCHAR"), ("auth", "VARCHAR"), ("firstName", "VARCHAR"), ("gender", "VARCHAR"),
        ("itemInSession", "INTEGER"), ("lastName", "VARCHAR"), ("length", "DOUBLE"),
        ("level", "VARCHAR"), ("location", "VARCHAR"), ("method", "VARCHAR"), ("page", "VARCHAR"),
        ("registration", "DOUBLE"), ("sessionId", "INTEGER"), ("song", "VARCHAR"),
        ("status", "INTEGER"), ("ts", "BIGINT"), ("userAgent", "VARCHAR"), ("userId", "INTEGER"),
    ],
    epoch_ts="ts",
)
LOAD_STAGING_SONGS_SQL = _staging_sql(
    SONG_PREFIX,
    [
        ("num_songs", "INTEGER"), ("artist_id", "VARCHAR"), ("artist_latitude", "DOUBLE"),
        ("artist_longitude", "DOUBLE"), ("artist_location", "VARCHAR"), ("artist_name", "VARCHAR"),
        ("song_id", "VARCHAR"), ("title", "VARCHAR"), ("duration", "DOUBLE"), ("year", "INTEGER"),
    ],
)
