"""Small hand-built inputs with known results. Names, emails and serial
numbers here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LISTEN_EVENTS_DDL = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId INT, song STRING, status INT, ts BIGINT, userAgent STRING, "
    "userId STRING"
)
SONG_CATALOG_DDL = (
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, "
    "year INT"
)


def ms(text: str) -> int:
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def warehouse_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """A catalog with an artist listed in two cities, an exact repeat and a
    song without duration; a log with a repeated play, a level change, a case
    mismatch, a logged-out event and a play across New Year."""
    songs = [
        (1, "A1", 1.0, 2.0, "Oslo", "Ann", "S1", "Alpha", 180.0, 2000),
        (1, "A1", 1.0, 2.0, "Bergen", "Ann", "S2", "Beta", 240.0, 2000),
        (1, "A2", 1.0, 2.0, "", "Bo", "S3", "Gamma", 300.5, 2000),
        (1, "A2", 1.0, 2.0, "", "Bo", "S3", "Gamma", 300.5, 2000),
        (1, "A3", 1.0, 2.0, None, "Cy", "S4", "Delta", None, 2000),
    ]

    def ev(ts, uid, level, page, song, artist, session, location):
        logged_in = uid != ""
        return (
            artist, "Logged In" if logged_in else "Logged Out", "Fn" if logged_in else None,
            "M" if logged_in else None, 0, "Ln" if logged_in else None, 200.0, level, location,
            "PUT", page, 1.0e12 if logged_in else None, session, song, 200, ms(ts), "UA", uid,
        )

    events = [
        ev("2018-11-30 10:00:00", "1", "free", "NextSong", "Alpha", "Ann", 10, "X"),
        ev("2018-11-30 10:00:00", "1", "free", "NextSong", "Alpha", "Ann", 10, "X"),
        ev("2018-11-30 10:04:30", "1", "free", "NextSong", "Gamma", "Bo", 10, "X"),
        ev("2018-12-02 09:00:00", "1", "paid", "NextSong", "Beta", "Ann", 11, "X"),
        ev("2019-01-05 09:00:00", "1", "paid", "NextSong", "Delta", "Cy", 12, None),
        ev("2018-12-03 08:00:00", "2", "free", "NextSong", "alpha", "Ann", 20, "Y"),
        ev("2018-12-03 08:05:00", "", "free", "Home", None, None, 21, None),
    ]
    return (
        spark.createDataFrame(events, LISTEN_EVENTS_DDL),
        spark.createDataFrame(songs, SONG_CATALOG_DDL),
    )


CUSTOMER_DDL = (
    "customerName STRING, email STRING, phone STRING, birthDay DATE, serialNumber STRING, "
    "registrationDate BIGINT, lastUpdateDate BIGINT, shareWithResearchAsOfDate BIGINT, "
    "shareWithPublicAsOfDate BIGINT, shareWithFriendsAsOfDate BIGINT"
)


def lakehouse_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Two customers sharing serial N1, one without consent, one consenting at
    time 0, and a reading with no user."""

    def cust(email, serial, research):
        return ("Name " + email, email, "555", dt.date(1990, 1, 1), serial, 1, 2, research, None, None)

    customers = [cust("a", "N1", 100), cust("b", "N1", 300), cust("c", "N2", None), cust("d", "N3", 0)]
    readings = [("a", 100, 0.5, 0.25, 0.125), ("a", 200, 0.5, 0.25, 0.125), ("b", 200, 1.0, 1.0, 1.0),
                ("c", 200, 1.5, 1.5, 1.5), (None, 200, 2.0, 2.0, 2.0)]
    steps = [(200, "N1", 10), (201, "N1", 11), (200, "N2", 12), (200, "N3", 13)]
    return (
        spark.createDataFrame(customers, CUSTOMER_DDL),
        spark.createDataFrame(readings, "user STRING, timestamp BIGINT, x FLOAT, y FLOAT, z FLOAT"),
        spark.createDataFrame(
            steps, "sensorReadingTime BIGINT, serialNumber STRING, distanceFromObject INT"
        ),
    )
