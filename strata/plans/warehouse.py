"""Star-schema warehouse: staging tables, the songplays fact and the users,
songs, artists and time dimensions.

Dimensions keep the warehouse's semantics: ``SELECT DISTINCT`` over whole
attribute tuples, so they are not unique on their declared keys (a user seen
as both free and paid has two rows). ``users_latest_level`` is the one-row-per-
user alternative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import (
    calendar_parts,
    epoch_ms_to_timestamp,
    epoch_ntz,
    minutes_between,
    strict_number,
)
from strata.operators.similar_text import near_text_pairs
from strata.operators.ordering import sessions_by_gap, with_previous
from strata.operators.surrogate import with_dense_id
from strata.schemas import SONGPLAY_COLUMNS
from strata.sources.tables import checkpointed

# ---------------------------------------------------------------- staging


def stage_events(listen_events: DataFrame) -> DataFrame:
    """Log events in the declared staging schema: ``ts`` (epoch ms) becomes a
    UTC wall-clock timestamp, ``userId`` text becomes an integer ('' is null)."""
    return listen_events.select(
        "artist",
        "auth",
        "firstName",
        "gender",
        F.col("itemInSession").cast("int").alias("itemInSession"),
        "lastName",
        F.col("length").cast("double").alias("length"),
        "level",
        "location",
        "method",
        "page",
        F.col("registration").cast("double").alias("registration"),
        F.col("sessionId").cast("int").alias("sessionId"),
        "song",
        F.col("status").cast("int").alias("status"),
        epoch_ms_to_timestamp("ts").alias("ts"),
        "userAgent",
        strict_number(F.col("userId").cast("string"), "int").alias("userId"),
    )


def stage_songs(song_catalog: DataFrame) -> DataFrame:
    """Song records in the declared staging schema."""
    return song_catalog.select(
        F.col("num_songs").cast("int").alias("num_songs"),
        "artist_id",
        F.col("artist_latitude").cast("double").alias("artist_latitude"),
        F.col("artist_longitude").cast("double").alias("artist_longitude"),
        "artist_location",
        "artist_name",
        "song_id",
        "title",
        F.col("duration").cast("double").alias("duration"),
        F.col("year").cast("int").alias("year"),
    )


# ---------------------------------------------------------------- fact


def song_plays(staged_events: DataFrame) -> DataFrame:
    """Events that are song plays (``page = 'NextSong'``)."""
    return staged_events.where(F.col("page") == F.lit("NextSong"))


def matched_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The fact's eight columns for every play matched to a catalog song on
    exact title and artist name (duration is not compared), repeats kept.

    The catalog side is reduced to its distinct (title, artist name, song id,
    artist id) tuples first; repeated catalog records would only be removed by
    the fact's ``distinct`` anyway, so this shrinks the join without changing
    the result.
    """
    plays = song_plays(staged_events).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist"
    )
    catalog = staged_songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    matched = plays.join(
        catalog,
        (plays["song"] == catalog["title"]) & (plays["artist"] == catalog["artist_name"]),
        "inner",
    )
    return matched.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplay_rows(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The fact's eight columns, one row per distinct matched play."""
    return matched_plays(staged_events, staged_songs).distinct()


def songplays(staged_events: DataFrame, staged_songs: DataFrame, start: int = 0) -> DataFrame:
    """The songplays fact with ``songplay_id`` = ``start`` .. ``start + n - 1``.

    Ids follow the order of (start_time, user_id, level, song_id, artist_id,
    session_id, location, user_agent), so a rerun on the same input assigns
    the same ids, and later plays get larger ids. Repeated plays are dropped
    inside the ordering's range partitions, so the fact is shuffled once.
    """
    return with_dense_id(
        matched_plays(staged_events, staged_songs),
        SONGPLAY_COLUMNS,
        "songplay_id",
        start,
        distinct=True,
    )


# ---------------------------------------------------------------- dimensions


def users_dimension(staged_events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) tuples of song
    plays with a user id, matched to the catalog or not."""
    return (
        song_plays(staged_events)
        .where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def users_latest_level(staged_events: DataFrame) -> DataFrame:
    """One row per user: the attributes of the user's latest song play.

    Ties on the latest ``ts`` go to the smallest (level, first name, last name,
    gender) in text order with nulls last. Implemented as one ``min`` over a
    struct so the aggregation is partial (map-side) and a user with a huge
    history never lands in a single task as raw rows.
    """

    def nulls_last(c: str):
        return [F.col(c).isNull(), F.col(c)]

    pick = F.struct(
        # microseconds from ts back to the epoch: smaller means later
        F.timestamp_diff("MICROSECOND", F.col("ts"), epoch_ntz()).alias("neg_ts"),
        *[e.alias(f"{c}_{i}") for c in ("level", "firstName", "lastName", "gender") for i, e in enumerate(nulls_last(c))],
        F.col("level").alias("v_level"),
        F.col("firstName").alias("v_first"),
        F.col("lastName").alias("v_last"),
        F.col("gender").alias("v_gender"),
    )
    best = (
        song_plays(staged_events)
        .where(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(F.min(pick).alias("b"))
    )
    return best.select(
        "user_id",
        F.col("b.v_first").alias("first_name"),
        F.col("b.v_last").alias("last_name"),
        F.col("b.v_gender").alias("gender"),
        F.col("b.v_level").alias("level"),
    )


def level_transitions(staged_events: DataFrame) -> DataFrame:
    """Each change of a user's subscription level between consecutive logged
    events (any page): ``user_id``, ``changed_at`` (time of the first event at
    the new level), ``from_level`` and ``to_level``.

    Events of a user are ordered by time, then session id, item in session and
    level. The predecessor comes from :func:`strata.operators.with_previous`, so
    a user with a huge history is spread over many tasks instead of one window
    partition.
    """
    events = staged_events.where(
        F.col("userId").isNotNull() & F.col("level").isNotNull()
    ).select(F.col("userId").alias("user_id"), "ts", "sessionId", "itemInSession", "level")
    paired = with_previous(events, ["user_id"], ["ts", "sessionId", "itemInSession"], ["level"])
    return paired.where(F.col("previous_level") != F.col("level")).select(
        "user_id",
        F.col("ts").alias("changed_at"),
        F.col("previous_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def listening_sessions(staged_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's song plays grouped into listening sessions, where more than
    ``gap_minutes`` without a play ends a session: ``user_id``,
    ``session_start``, ``session_end``, ``plays`` and ``duration_minutes``.
    Logged session ids only order plays at the same instant, so the result can
    be checked against them. Built by :func:`strata.operators.sessions_by_gap`,
    which never gathers one user's plays into one task.
    """
    plays = (
        song_plays(staged_events)
        .where(F.col("userId").isNotNull())
        .select(F.col("userId").alias("user_id"), "ts", "sessionId", "itemInSession")
    )
    limit = F.lit(gap_minutes * 60_000_000)
    runs = sessions_by_gap(
        plays,
        ["user_id"],
        "ts",
        ["sessionId", "itemInSession"],
        lambda previous, current: F.timestamp_diff("MICROSECOND", previous, current) > limit,
    )
    return runs.select(
        "user_id",
        "session_start",
        "session_end",
        F.col("rows").alias("plays"),
        minutes_between("session_start", "session_end").alias("duration_minutes"),
    )


# The log page recorded when an advert is played to the listener.
ADVERT_PAGE = "Roll Advert"


def ads_per_play(staged_events: DataFrame) -> DataFrame:
    """Advert events per song play by subscription level and hour of day, over
    every logged event (signed in or not): ``level``, ``hour``, ``adverts``,
    ``plays`` and ``adverts_per_play`` (null when the group has no plays).
    One partially aggregated pass; the groups are few whatever the data size.
    """
    is_ad = (F.col("page") == F.lit(ADVERT_PAGE)).cast("long")
    is_play = (F.col("page") == F.lit("NextSong")).cast("long")
    counts = staged_events.groupBy("level", F.hour("ts").cast("int").alias("hour")).agg(
        F.coalesce(F.sum(is_ad), F.lit(0)).alias("adverts"),
        F.coalesce(F.sum(is_play), F.lit(0)).alias("plays"),
    )
    ratio = F.when(F.col("plays") > 0, F.col("adverts").cast("double") / F.col("plays"))
    return counts.where((F.col("adverts") > 0) | (F.col("plays") > 0)).select(
        "level", "hour", "adverts", "plays", ratio.alias("adverts_per_play")
    )


def song_skips(staged_events: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Per (song, artist) of song plays with a user: ``plays``, ``skips`` (plays
    followed by the same user's next play less than ``within_seconds`` later;
    a next play at the very same instant is a copy, not a skip) and
    ``skip_rate``.

    The next play comes from :func:`strata.operators.with_previous` (each play
    looks back at the play it cut short), so a heavy listener spans many tasks;
    both counts are partial aggregations joined per song. A play logged twice
    counts once.
    """
    plays = (
        song_plays(staged_events)
        .where(F.col("userId").isNotNull())
        .select(F.col("userId").alias("user_id"), "ts", "sessionId", "itemInSession", "song", "artist")
        .distinct()
    )
    paired = with_previous(
        plays, ["user_id"], ["ts", "sessionId", "itemInSession"], ["song", "artist", "ts"]
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("previous_ts"), F.col("ts"))
    skips = (
        paired.where((gap > 0) & (gap < F.lit(within_seconds * 1_000_000)))
        .groupBy(F.col("previous_song").alias("s_song"), F.col("previous_artist").alias("s_artist"))
        .agg(F.count(F.lit(1)).alias("skips"))
    )
    per_song = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    same = per_song["song"].eqNullSafe(skips["s_song"]) & per_song["artist"].eqNullSafe(skips["s_artist"])
    counted = F.coalesce(F.col("skips"), F.lit(0)).cast("long")
    return per_song.join(skips, same, "left").select(
        "song", "artist", "plays", counted.alias("skips"), (counted / F.col("plays")).alias("skip_rate")
    )


# Log pages of the upgrade flow: the offer and the confirmed submission.
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"


def upgrade_funnel(staged_events: DataFrame) -> DataFrame:
    """Per calendar day: ``viewed_upgrade`` (distinct users who opened the
    upgrade page), ``submitted_upgrade`` (distinct users who submitted an
    upgrade) and ``played_paid_after`` (of those, users with a song play as a
    paid user at or after their first submission that day).

    Whether a user played as paid after a submission needs only the user's
    last paid play, one row per user from a partial aggregation, so no user's
    plays meet the submissions row by row.
    """
    events = staged_events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "page", "level"
    )
    day = F.to_date("ts").alias("day")
    viewed = (
        events.where(F.col("page") == F.lit(UPGRADE_PAGE))
        .groupBy(day)
        .agg(F.count_distinct("user_id").alias("viewed_upgrade"))
    )
    submitted = (
        events.where(F.col("page") == F.lit(SUBMIT_UPGRADE_PAGE))
        .groupBy(day, "user_id")
        .agg(F.min("ts").alias("submitted_at"))
    )
    last_paid = (
        events.where((F.col("page") == F.lit("NextSong")) & (F.col("level") == F.lit("paid")))
        .groupBy("user_id")
        .agg(F.max("ts").alias("last_paid_play"))
    )
    converted = F.coalesce(F.col("last_paid_play") >= F.col("submitted_at"), F.lit(False))
    per_day = (
        submitted.join(last_paid, "user_id", "left")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("submitted_upgrade"),
            F.count_if(converted).alias("played_paid_after"),
        )
    )
    return viewed.join(per_day, "day", "full_outer").select(
        "day",
        F.coalesce("viewed_upgrade", F.lit(0)).cast("long").alias("viewed_upgrade"),
        F.coalesce("submitted_upgrade", F.lit(0)).cast("long").alias("submitted_upgrade"),
        F.coalesce("played_paid_after", F.lit(0)).cast("long").alias("played_paid_after"),
    )


# The log page that confirms a cancelled subscription.
CANCELLATION_PAGE = "Cancellation Confirmation"


def churned_users(staged_events: DataFrame) -> DataFrame:
    """Users who cancelled: ``user_id``, ``churned_at`` (their latest
    cancellation confirmation), ``level_at_churn`` (the level on that event;
    ties go to the smallest level text), ``plays`` (song plays up to and
    including ``churned_at``), ``first_seen`` (their first logged event) and
    ``days_to_churn`` (fractional days from ``first_seen`` to ``churned_at``).

    Per-user figures come from partial (map-side) aggregations. Plays are
    counted by joining them with one row per churned user, so the join's
    other side holds one row per key however many plays a user has.
    """
    events = staged_events.where(F.col("userId").isNotNull())
    cancel = F.col("page") == F.lit(CANCELLATION_PAGE)
    # Smallest struct = latest time, then non-null, then smallest level.
    latest_cancel = F.struct(
        F.timestamp_diff("MICROSECOND", F.col("ts"), epoch_ntz()).alias("neg_ts"),
        F.col("level").isNull().alias("no_level"),
        F.col("level").alias("level"),
    )
    churn = (
        events.groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.max(F.when(cancel, F.col("ts"))).alias("churned_at"),
            F.min(F.when(cancel, latest_cancel)).alias("c"),
            F.min("ts").alias("first_seen"),
        )
        .where(F.col("churned_at").isNotNull())
        .select("user_id", "churned_at", F.col("c.level").alias("level_at_churn"), "first_seen")
    )
    plays = song_plays(events).select(F.col("userId").alias("p_user"), F.col("ts").alias("p_ts"))
    until = churn.select(F.col("user_id").alias("c_user"), F.col("churned_at").alias("c_at"))
    # The second key makes Spark shuffle both sides for this join, so that it can split a user
    # with a large share of the plays.
    same = (plays["p_user"] == until["c_user"]) & (F.hash(plays["p_user"]) == F.hash(until["c_user"]))
    counted = (
        plays.join(until, same & (plays["p_ts"] <= until["c_at"]))
        .groupBy(F.col("p_user").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return churn.join(counted, "user_id", "left").select(
        "user_id",
        "churned_at",
        "level_at_churn",
        F.coalesce(F.col("plays"), F.lit(0)).cast("long").alias("plays"),
        "first_seen",
        (minutes_between("first_seen", "churned_at") / F.lit(24 * 60.0)).alias("days_to_churn"),
    )


def songs_dimension(staged_songs: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) with a song id."""
    return (
        staged_songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def artists_dimension(staged_songs: DataFrame) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude) with an artist id."""
    return (
        staged_songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def artist_name_variants(artists: DataFrame) -> DataFrame:
    """Rows of the artists dimension whose ``artist_id`` has more than one
    distinct (name, location, latitude, longitude) tuple, each with
    ``variant_count``. A fact-to-artist join counts a play once per variant, so
    these are the rows that inflate artist-level reports.

    Variants are counted per artist with a partial aggregation and joined back
    to the (distinct) dimension rows; no artist's variants are gathered into
    one row.
    """
    counts = (
        artists.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("variant_count"))
        .where(F.col("variant_count") > 1)
    )
    return artists.join(counts, "artist_id").select(
        "artist_id", "name", "location", "latitude", "longitude", "variant_count"
    )


def time_dimension(fact: DataFrame) -> DataFrame:
    """Calendar parts of each distinct ``start_time`` of the fact."""
    parts = calendar_parts("start_time")
    return fact.select("start_time").distinct().select(
        "start_time", *[v.alias(k) for k, v in parts.items()]
    )


# ---------------------------------------------------------------- diagnostics


def _loosely(text: Column) -> Column:
    """Text without white space around it, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def unmatched_plays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Song plays matching no catalog song exactly, per distinct (song, artist)
    text, with ``near_match`` when a catalog song matches after trimming white
    space and ignoring case.

    Plays are counted per (song, artist) first (partially, map-side), so both
    checks join one row per distinct pair, however many plays a popular song
    has. Both are equi-joins on (possibly normalised) keys against the
    catalog's distinct key tuples, never a comparison of every play with every
    song.
    """
    per_pair = (
        song_plays(staged_events)
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    exact = staged_songs.select(
        F.col("title").alias("k_song"), F.col("artist_name").alias("k_artist")
    ).distinct()
    grouped = per_pair.join(
        exact,
        (per_pair["song"] == exact["k_song"]) & (per_pair["artist"] == exact["k_artist"]),
        "left_anti",
    )

    norm = _loosely
    loose = staged_songs.select(
        norm(F.col("title")).alias("n_song"), norm(F.col("artist_name")).alias("n_artist")
    ).where(F.col("n_song").isNotNull() & F.col("n_artist").isNotNull()).distinct()
    flagged = grouped.join(
        loose,
        (norm(grouped["song"]) == loose["n_song"]) & (norm(grouped["artist"]) == loose["n_artist"]),
        "left",
    )
    return flagged.select(
        "song", "artist", "plays", F.col("n_song").isNotNull().alias("near_match")
    )


def misspelt_plays(staged_events: DataFrame, staged_songs: DataFrame, most: int = 2) -> DataFrame:
    """Unmatched (song, artist) texts of plays with the catalog song they most likely
    mean: the nearest (``title``, ``artist_name``), if no more than ``most`` characters of
    both together are missing, extra or different once case and surrounding white space
    are ignored. Ties go to the smallest title, then artist name.

    Near titles and near artist names are found apart, among the distinct texts of each.
    These are far fewer than the pairs of both, and plays and songs then meet by equality."""
    unmatched = unmatched_plays(staged_events, staged_songs).drop("near_match")
    plays = unmatched.withColumns({"played_song": _loosely(F.col("song")), "played_artist": _loosely(F.col("artist"))})
    plays = checkpointed(plays.where("played_song IS NOT NULL AND played_artist IS NOT NULL"))
    songs = staged_songs.select("title", "artist_name").distinct()
    songs = songs.withColumns({"listed_title": _loosely(F.col("title")), "listed_name": _loosely(F.col("artist_name"))})
    titles = near_text_pairs(plays, songs, "played_song", "listed_title", most)
    names = near_text_pairs(plays, songs, "played_artist", "listed_name", most)
    titles = titles.withColumn("title_edits", F.levenshtein("played_song", "listed_title"))
    names = names.withColumn("name_edits", F.levenshtein("played_artist", "listed_name"))
    distance = F.col("title_edits") + F.col("name_edits")
    meant = plays.join(titles, "played_song").join(names, "played_artist").withColumn("distance", distance).where(F.col("distance") <= most)
    compared = meant.join(songs, ["listed_title", "listed_name"])
    nearest = F.min(F.struct("distance", "title", "artist_name")).alias("best")
    return compared.groupBy("song", "artist", "plays").agg(nearest).select(
        "song", "artist", "plays", "best.title", "best.artist_name", "best.distance"
    )


# ---------------------------------------------------------------- DuckDB SQL stating each result
# DuckDB SQL over the raw input tables, used by the tests as an independent
# statement of what each function above returns.

SONGPLAY_ROWS_SQL = """
SELECT DISTINCT epoch_ms(e.ts) AS start_time,
       CAST(NULLIF(trim(e.userId), '') AS INTEGER) AS user_id,
       e.level, s.song_id, s.artist_id, e.sessionId AS session_id,
       e.location, e.userAgent AS user_agent
FROM listen_events e
JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

SONGPLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
         session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 AS BIGINT)
         AS songplay_id, *
FROM ({SONGPLAY_ROWS_SQL}) r
"""

USERS_DIMENSION_SQL = """
SELECT DISTINCT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events
WHERE page = 'NextSong' AND NULLIF(trim(userId), '') IS NOT NULL
"""

USERS_LATEST_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY CAST(NULLIF(trim(userId), '') AS INTEGER)
           ORDER BY ts DESC, level ASC NULLS LAST, firstName ASC NULLS LAST,
                    lastName ASC NULLS LAST, gender ASC NULLS LAST) AS rn
  FROM listen_events
  WHERE page = 'NextSong' AND NULLIF(trim(userId), '') IS NOT NULL)
WHERE rn = 1
"""

LEVEL_TRANSITIONS_SQL = """
SELECT user_id, ts AS changed_at, previous_level AS from_level, level AS to_level FROM (
  SELECT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id, epoch_ms(ts) AS ts, level,
         lag(level) OVER (PARTITION BY CAST(NULLIF(trim(userId), '') AS INTEGER)
                          ORDER BY ts, sessionId, itemInSession, level) AS previous_level
  FROM listen_events
  WHERE NULLIF(trim(userId), '') IS NOT NULL AND level IS NOT NULL)
WHERE previous_level <> level
"""

LISTENING_SESSIONS_BY_GAP_SQL = """
WITH p AS (
  SELECT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id, epoch_ms(ts) AS ts,
         sessionId, itemInSession
  FROM listen_events WHERE page = 'NextSong' AND NULLIF(trim(userId), '') IS NOT NULL),
q AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev
  FROM p),
r AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
               ROWS UNBOUNDED PRECEDING) AS session_no
  FROM q)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays,
       date_diff('microsecond', min(ts), max(ts)) / 60000000.0 AS duration_minutes
FROM r GROUP BY user_id, session_no
"""

ADS_PER_PLAY_SQL = """
SELECT level, hour(epoch_ms(ts)) AS hour,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       CASE WHEN count(*) FILTER (WHERE page = 'NextSong') > 0
            THEN CAST(count(*) FILTER (WHERE page = 'Roll Advert') AS DOUBLE)
                 / count(*) FILTER (WHERE page = 'NextSong') END AS adverts_per_play
FROM listen_events
GROUP BY level, hour(epoch_ms(ts))
HAVING count(*) FILTER (WHERE page IN ('Roll Advert', 'NextSong')) > 0
"""

SONG_SKIPS_SQL = """
WITH p AS (
  SELECT DISTINCT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id, epoch_ms(ts) AS ts,
         sessionId, itemInSession, song, artist
  FROM listen_events WHERE page = 'NextSong' AND NULLIF(trim(userId), '') IS NOT NULL),
q AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(song) OVER w AS prev_song, lag(artist) OVER w AS prev_artist
  FROM p
  WINDOW w AS (PARTITION BY user_id
               ORDER BY ts, sessionId, itemInSession, song NULLS FIRST, artist NULLS FIRST)),
s AS (
  SELECT prev_song AS song, prev_artist AS artist, count(*) AS skips FROM q
  WHERE ts > prev_ts AND ts - prev_ts < INTERVAL 30 SECOND GROUP BY 1, 2),
n AS (SELECT song, artist, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT n.song, n.artist, n.plays, coalesce(s.skips, 0) AS skips,
       coalesce(s.skips, 0) / n.plays AS skip_rate
FROM n LEFT JOIN s ON n.song IS NOT DISTINCT FROM s.song AND n.artist IS NOT DISTINCT FROM s.artist
"""

UPGRADE_FUNNEL_SQL = """
WITH e AS (
  SELECT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id, epoch_ms(ts) AS ts, page, level
  FROM listen_events WHERE NULLIF(trim(userId), '') IS NOT NULL),
v AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS viewed_upgrade
      FROM e WHERE page = 'Upgrade' GROUP BY 1),
s AS (SELECT CAST(ts AS DATE) AS day, user_id, min(ts) AS submitted_at
      FROM e WHERE page = 'Submit Upgrade' GROUP BY 1, 2),
lp AS (SELECT user_id, max(ts) AS last_paid_play
       FROM e WHERE page = 'NextSong' AND level = 'paid' GROUP BY 1),
sd AS (SELECT s.day, count(*) AS submitted_upgrade,
              count(*) FILTER (WHERE lp.last_paid_play >= s.submitted_at) AS played_paid_after
       FROM s LEFT JOIN lp USING (user_id) GROUP BY 1)
SELECT coalesce(v.day, sd.day) AS day, coalesce(v.viewed_upgrade, 0) AS viewed_upgrade,
       coalesce(sd.submitted_upgrade, 0) AS submitted_upgrade,
       coalesce(sd.played_paid_after, 0) AS played_paid_after
FROM v FULL OUTER JOIN sd ON v.day = sd.day
"""

CHURNED_USERS_SQL = """
WITH e AS (
  SELECT CAST(NULLIF(trim(userId), '') AS INTEGER) AS user_id, epoch_ms(ts) AS ts, page, level
  FROM listen_events WHERE NULLIF(trim(userId), '') IS NOT NULL),
c AS (SELECT user_id, max(ts) AS churned_at FROM e
      WHERE page = 'Cancellation Confirmation' GROUP BY user_id),
l AS (SELECT e.user_id, min(e.level) AS level_at_churn FROM e JOIN c
        ON e.user_id = c.user_id AND e.ts = c.churned_at
      WHERE e.page = 'Cancellation Confirmation' GROUP BY e.user_id),
f AS (SELECT user_id, min(ts) AS first_seen FROM e GROUP BY user_id),
p AS (SELECT e.user_id, count(*) AS plays FROM e JOIN c ON e.user_id = c.user_id
      WHERE e.page = 'NextSong' AND e.ts <= c.churned_at GROUP BY e.user_id)
SELECT c.user_id, c.churned_at, l.level_at_churn, coalesce(p.plays, 0) AS plays, f.first_seen,
       date_diff('microsecond', f.first_seen, c.churned_at) / 86400000000.0 AS days_to_churn
FROM c JOIN l USING (user_id) JOIN f USING (user_id) LEFT JOIN p USING (user_id)
"""

SONGS_DIMENSION_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_catalog WHERE song_id IS NOT NULL
"""

ARTISTS_DIMENSION_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""

ARTIST_NAME_VARIANTS_SQL = f"""
WITH a AS ({ARTISTS_DIMENSION_SQL})
SELECT a.*, c.variant_count
FROM a JOIN (SELECT artist_id, count(*) AS variant_count FROM a GROUP BY artist_id
             HAVING count(*) > 1) c ON a.artist_id = c.artist_id
"""

TIME_DIMENSION_SQL = f"""
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT start_time FROM ({SONGPLAY_ROWS_SQL}) r) t
"""

UNMATCHED_PLAYS_SQL = """
WITH plays AS (
  SELECT song, artist FROM listen_events e
  WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist)),
grouped AS (SELECT song, artist, count(*) AS plays FROM plays GROUP BY ALL)
SELECT g.song, g.artist, g.plays,
       EXISTS (SELECT 1 FROM song_catalog s
               WHERE lower(trim(s.title)) = lower(trim(g.song))
                 AND lower(trim(s.artist_name)) = lower(trim(g.artist))) AS near_match
FROM grouped g
"""

PLAYS_PER_LISTENER_DAY_SQL = f"""
SELECT user_id, CAST(start_time AS DATE) AS play_date, count(*) AS plays, count(DISTINCT song_id) AS distinct_songs
FROM ({SONGPLAY_ROWS_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL
"""
