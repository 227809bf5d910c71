"""Warehouse jobs: the fact, the dimensions and the twelve reports (with their
variants), each computed from ``listen_events`` and ``song_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.star import build_star, staged_inputs
from strata.plans import reports as rp
from strata.plans import warehouse as wh
from strata.plans.recommendations import play_counts, suggest_songs


def songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songplays fact with dense, rerun-stable surrogate keys."""
    events, songs = staged_inputs(spark, source_dir)
    return wh.songplays(events, songs)


def users_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct user attribute tuples seen on song plays (a user whose level changed
    has one row per level)."""
    return build_star(spark, source_dir).users


def users_latest_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user with the attributes of the user's latest song play."""
    return build_star(spark, source_dir).users_latest


def level_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of subscription level between a user's consecutive events."""
    events, _ = staged_inputs(spark, source_dir)
    return wh.level_transitions(events)


def listening_sessions_by_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song plays per user grouped into sessions by 30 minutes of inactivity."""
    events, _ = staged_inputs(spark, source_dir)
    return wh.listening_sessions(events)


def ads_per_play_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advert events per song play by subscription level and hour of day."""
    events, _ = staged_inputs(spark, source_dir)
    return wh.ads_per_play(events)


def song_skips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and skips per song, a skip being a play cut short by the same
    user's next play within 30 seconds."""
    events, _ = staged_inputs(spark, source_dir)
    return wh.song_skips(events)


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: users who opened the upgrade page, who submitted an upgrade,
    and who then played as paid users."""
    events, _ = staged_inputs(spark, source_dir)
    return wh.upgrade_funnel(events)


def churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who cancelled, with level at cancellation, plays until then and
    days from first event to cancellation."""
    events, _ = staged_inputs(spark, source_dir)
    return wh.churned_users(events)


def songs_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalog song tuples with a song id."""
    return build_star(spark, source_dir).songs


def artists_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalog artist tuples with an artist id."""
    return build_star(spark, source_dir).artists


def artist_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist ids listed in the catalog under more than one name or location."""
    return wh.artist_name_variants(build_star(spark, source_dir).artists)


def time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts (hour, day, ISO week, month, year, weekday) of each distinct play
    time in the fact."""
    return build_star(spark, source_dir).time


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song plays that match no catalog song, flagging near misses that differ only in
    case or white space."""
    events, songs = staged_inputs(spark, source_dir)
    return wh.unmatched_plays(events, songs)


def match_misspelt_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song plays that match no catalog song, with the song that they most likely mean."""
    events, songs = staged_inputs(spark, source_dir)
    return wh.misspelt_plays(events, songs)


def recommend_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten songs for every listener that they have not played yet, best first."""
    star = build_star(spark, source_dir)
    suggested = suggest_songs(play_counts(star.fact))
    # A song listed more than once goes by its first title.
    titles = star.songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return suggested.join(titles, "song_id").select("user_id", "place", "song_id", "title", "score")


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most played (song title, artist name) groups."""
    s = build_star(spark, source_dir)
    return rp.top_songs(s.fact, s.songs, s.artists)


def top_songs_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most played songs; counts are exact, so they meet any error bound
    asked of an estimate."""
    s = build_star(spark, source_dir)
    return rp.top_songs_approx(s.fact, s.songs, s.artists)


def hourly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and distinct listeners for each hour of the day."""
    return rp.hourly_activity(build_star(spark, source_dir).fact)


def hourly_activity_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per hour of the day with HyperLogLog estimates of distinct listeners."""
    return rp.hourly_activity(build_star(spark, source_dir).fact, approx=True)


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and active listeners per calendar month, with the change from the previous
    month present."""
    return rp.monthly_growth(build_star(spark, source_dir).fact)


def monthly_growth_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly plays and growth, with HyperLogLog estimates of active listeners."""
    return rp.monthly_growth(build_star(spark, source_dir).fact, approx=True)


def song_plays_per_listener_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and distinct songs per listener and day, to watch how widely listeners explore."""
    return rp.plays_per_listener_day(build_star(spark, source_dir).fact)


def top_artists_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen most played (artist location, artist name) pairs over all locations."""
    s = build_star(spark, source_dir)
    return rp.top_artists_by_location(s.fact, s.artists)


def engagement_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and plays per listener by the users dimension's level."""
    s = build_star(spark, source_dir)
    return rp.engagement_by_level(s.fact, s.users)


def engagement_by_level_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement by level with each user counted once, under the user's latest level."""
    s = build_star(spark, source_dir)
    return rp.engagement_by_level(s.fact, s.users_latest)


def weekend_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays on weekend days (Friday and Saturday in the warehouse's weekday numbering)
    versus other days."""
    return rp.weekend_split(build_star(spark, source_dir).fact)


def weekend_split_saturday_sunday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend versus weekday plays with Saturday and Sunday as the weekend."""
    return rp.weekend_split(build_star(spark, source_dir).fact, weekend_days=("0", "6"))


def demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners, plays and plays per listener by gender and level, most plays first."""
    s = build_star(spark, source_dir)
    return rp.demographics(s.fact, s.users)


def demographics_latest_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics with each user counted once, under the user's latest attributes."""
    s = build_star(spark, source_dir)
    return rp.demographics(s.fact, s.users_latest)


def listening_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty listener locations with the most plays, with distinct listeners and artists."""
    return rp.listening_geography(build_star(spark, source_dir).fact)


def listening_geography_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top listener locations with HyperLogLog estimates of distinct listeners and artists."""
    return rp.listening_geography(build_star(spark, source_dir).fact, approx=True)


def duration_preference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and play-weighted mean song length per song duration band."""
    s = build_star(spark, source_dir)
    return rp.duration_preference(s.fact, s.songs)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active listeners by first-play month and activity month (yyyymm numbers
    subtracted, offsets up to twelve)."""
    return rp.cohort_retention(build_star(spark, source_dir).fact)


def cohort_retention_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention with true calendar-month offsets, so activity across New Year is kept."""
    return rp.cohort_retention(build_star(spark, source_dir).fact, calendar_months=True)


def peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hour ranked by plays within its day of the week."""
    return rp.peak_hours(build_star(spark, source_dir).fact)


def top_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty logged sessions with the most plays (at least two), with start, end and length."""
    s = build_star(spark, source_dir)
    return rp.top_sessions(s.fact, s.users)


def top_sessions_latest_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top sessions with each session counted once, labelled with the user's latest level."""
    s = build_star(spark, source_dir)
    return rp.top_sessions(s.fact, s.users_latest)
