"""The warehouse and its twelve reports on a hand-built log with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.plans import warehouse as wh
from tests.fixtures import warehouse_inputs


@pytest.fixture(scope="module")
def star(spark):
    events, songs = warehouse_inputs(spark)
    ev, so = wh.stage_events(events), wh.stage_songs(songs)
    fact = wh.songplay_rows(ev, so)
    return {
        "events": ev,
        "songs_raw": so,
        "fact": fact,
        "users": wh.users_dimension(ev),
        "songs": wh.songs_dimension(so),
        "artists": wh.artists_dimension(so),
        "time": wh.time_dimension(fact),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_table_sizes(star):
    assert star["fact"].count() == 4
    assert star["users"].count() == 3
    assert star["songs"].count() == 4
    assert star["artists"].count() == 4
    assert star["time"].count() == 4


def test_songplays_ids_dense_and_stable(star):
    a = wh.songplays(star["events"], star["songs_raw"])
    b = wh.songplays(star["events"], star["songs_raw"].repartition(3))
    assert sorted(r.songplay_id for r in a.collect()) == [0, 1, 2, 3]
    assert rows(a) == rows(b)
    first = a.orderBy("songplay_id").first()
    assert first.start_time == dt.datetime(2018, 11, 30, 10, 0)


def test_time_dimension_parts(star):
    t = {r.start_time: r for r in star["time"].collect()}
    sunday = t[dt.datetime(2018, 12, 2, 9, 0)]
    assert (sunday.hour, sunday.day, sunday.week, sunday.month, sunday.year, sunday.weekday) == (
        9, 2, 48, 12, 2018, "0",
    )


def test_unmatched_plays_flags_case_near_miss(star):
    got = rows(wh.unmatched_plays(star["events"], star["songs_raw"]))
    assert got == [("alpha", "Ann", 1, True)]


def test_sessions_by_inactivity_gap(spark):
    t0 = dt.datetime(2018, 11, 30, 23, 40)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    # user 1: gaps of exactly 30 minutes stay in one session, 30 min + 1 s
    # splits, and two plays at the same instant count twice; user 2 holds one
    # play; a play without a user and a non-play page are ignored.
    plays = [(1, at(m), 10, i) for i, m in enumerate([0, 30, 60])]
    plays += [(1, at(90) + dt.timedelta(seconds=1), 11, 0), (1, at(91), 11, 1), (1, at(91), 11, 1)]
    plays += [(2, at(5), 20, 0), (None, at(7), 30, 0)]
    events = spark.createDataFrame(
        [(u, t, s, i, "NextSong") for u, t, s, i in plays] + [(2, at(500), 20, 1, "Home")],
        "userId INT, ts TIMESTAMP_NTZ, sessionId INT, itemInSession INT, page STRING",
    )
    got = rows(wh.listening_sessions(events))
    assert got == [
        (1, at(0), at(60), 3, 60.0),
        (1, at(90) + dt.timedelta(seconds=1), at(91), 3, pytest.approx(59 / 60)),
        (2, at(5), at(5), 1, 0.0),
    ]


def test_churned_users(spark):
    day = dt.datetime(2018, 11, 1)

    def ev(user, hours, page, level="paid"):
        return (user, day + dt.timedelta(hours=hours), page, level)

    events = spark.createDataFrame(
        [
            # user 1 plays, cancels, comes back, plays and cancels again
            ev(1, 0, "Home"), ev(1, 1, "NextSong"), ev(1, 2, "Cancellation Confirmation"),
            ev(1, 3, "NextSong", "free"), ev(1, 36, "Cancellation Confirmation", "free"),
            ev(1, 36, "Cancellation Confirmation", "paid"), ev(1, 37, "NextSong"),
            # user 2 cancels without a single play; user 3 never cancels
            ev(2, 5, "Cancellation Confirmation", "free"),
            ev(3, 1, "NextSong"), ev(None, 4, "Cancellation Confirmation"),
        ],
        "userId INT, ts TIMESTAMP_NTZ, page STRING, level STRING",
    )
    got = rows(wh.churned_users(events))
    assert got == [
        (1, day + dt.timedelta(hours=36), "free", 2, day, 1.5),
        (2, day + dt.timedelta(hours=5), "free", 0, day + dt.timedelta(hours=5), 0.0),
    ]


def test_ads_per_play(spark):
    at9 = dt.datetime(2018, 11, 3, 9, 15)
    at10 = dt.datetime(2018, 11, 3, 10, 5)
    events = spark.createDataFrame(
        [("free", at9, "Roll Advert"), ("free", at9, "NextSong"), ("free", at9, "NextSong"),
         ("free", at10, "Roll Advert"), ("paid", at9, "NextSong"), ("paid", at10, "Home")],
        "level STRING, ts TIMESTAMP_NTZ, page STRING",
    )
    assert rows(wh.ads_per_play(events)) == [
        ("free", 9, 1, 2, 0.5), ("free", 10, 1, 0, None), ("paid", 9, 0, 1, 0.0)
    ]


def test_upgrade_funnel(spark):
    d1, d2 = dt.datetime(2018, 11, 5, 8), dt.datetime(2018, 11, 6, 8)

    def ev(user, when, page, level="free"):
        return (user, when, page, level)

    hour = dt.timedelta(hours=1)
    events = spark.createDataFrame(
        [
            # user 1 views twice, submits, plays as paid the next day
            ev(1, d1, "Upgrade"), ev(1, d1 + hour, "Upgrade"), ev(1, d1 + 2 * hour, "Submit Upgrade"),
            ev(1, d2, "NextSong", "paid"),
            # user 2 submits but its only paid play came before the submission
            ev(2, d1, "NextSong", "paid"), ev(2, d1 + hour, "Submit Upgrade"),
            # user 3 only views, on the second day; a view without a user is ignored
            ev(3, d2, "Upgrade"), ev(None, d2, "Upgrade"),
        ],
        "userId INT, ts TIMESTAMP_NTZ, page STRING, level STRING",
    )
    assert rows(wh.upgrade_funnel(events)) == [(d1.date(), 1, 2, 1), (d2.date(), 1, 0, 0)]


def test_song_skips(spark):
    t = dt.datetime(2018, 11, 7, 12)
    sec = dt.timedelta(seconds=1)

    def play(user, offset, song, item):
        return (user, t + offset * sec, 1, item, song, "band", "NextSong")

    events = spark.createDataFrame(
        [
            # user 1: a is cut short after 10 s, b is played out, c is last
            play(1, 0, "a", 0), play(1, 10, "b", 1), play(1, 250, "c", 2),
            # user 2: a copy of the same play at the same instant is no skip;
            # the next play 29 s later skips a, one 30 s later would not
            play(2, 0, "a", 0), play(2, 0, "a", 0), play(2, 29, "b", 1), play(2, 59, "c", 2),
            (None, t, 1, 0, "b", "band", "NextSong"), (1, t, 1, 5, "z", "band", "Home"),
        ],
        "userId INT, ts TIMESTAMP_NTZ, sessionId INT, itemInSession INT, song STRING, artist STRING, page STRING",
    )
    assert rows(wh.song_skips(events)) == [
        ("a", "band", 2, 2, 1.0), ("b", "band", 2, 0, 0.0), ("c", "band", 2, 0, 0.0)
    ]
