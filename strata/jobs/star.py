"""Loading the warehouse inputs and building the star schema in one place, so
every warehouse job sees the same fact and dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.plans import warehouse as wh
from strata.sources.tables import read_table


@dataclass(frozen=True)
class Star:
    """Staging tables, the fact's rows (without surrogate keys) and dimensions."""

    staging_events: DataFrame
    staging_songs: DataFrame
    fact: DataFrame
    users: DataFrame
    songs: DataFrame
    artists: DataFrame

    @property
    def users_latest(self) -> DataFrame:
        return wh.users_latest_level(self.staging_events)

    @property
    def time(self) -> DataFrame:
        return wh.time_dimension(self.fact)


def staged_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """``listen_events`` and ``song_catalog`` in their declared staging schemas."""
    events = wh.stage_events(read_table(spark, source_dir, "listen_events"))
    songs = wh.stage_songs(read_table(spark, source_dir, "song_catalog"))
    return events, songs


def build_star(spark: SparkSession, source_dir: str) -> Star:
    events, songs = staged_inputs(spark, source_dir)
    return Star(
        staging_events=events,
        staging_songs=songs,
        fact=wh.songplay_rows(events, songs),
        users=wh.users_dimension(events),
        songs=wh.songs_dimension(songs),
        artists=wh.artists_dimension(songs),
    )
