"""Declared schemas, required columns and declared keys of every table.

Warehouse schemas follow the warehouse DDL (staging tables all nullable);
lakehouse landing schemas follow the landing table definitions.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STAGING_EVENTS_DDL = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration DOUBLE, sessionId INT, song STRING, status INT, "
    "ts TIMESTAMP_NTZ, userAgent STRING, userId INT"
)
STAGING_SONGS_DDL = (
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DOUBLE, year INT"
)
SONGPLAYS_DDL = (
    "songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id INT, level STRING, "
    "song_id STRING, artist_id STRING, session_id INT, location STRING, user_agent STRING"
)
USERS_DDL = "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING"
SONGS_DDL = "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"
ARTISTS_DDL = "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"
TIME_DDL = (
    "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday STRING"
)

CUSTOMER_DDL = (
    "customerName STRING, email STRING, phone STRING, birthDay DATE, serialNumber STRING, "
    "registrationDate BIGINT, lastUpdateDate BIGINT, shareWithResearchAsOfDate BIGINT, "
    "shareWithPublicAsOfDate BIGINT, shareWithFriendsAsOfDate BIGINT"
)
ACCELEROMETER_DDL = "user STRING, timestamp BIGINT, x FLOAT, y FLOAT, z FLOAT"
STEP_TRAINER_DDL = "sensorReadingTime BIGINT, serialNumber STRING, distanceFromObject INT"
TRAINING_DDL = "user STRING, timestamp BIGINT, x FLOAT, y FLOAT, z FLOAT, distanceFromObject INT"

# The eight columns that identify one song play (everything but the surrogate key).
SONGPLAY_COLUMNS = [
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]

# Columns declared NOT NULL in the warehouse DDL, per published table.
REQUIRED_COLUMNS = {
    "songplays": ["songplay_id", "start_time", "user_id", "song_id", "artist_id"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}

# Declared primary keys of the published warehouse tables.
DECLARED_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}


def struct(ddl: str) -> StructType:
    """``StructType`` of a DDL column list."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
