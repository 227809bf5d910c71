"""Raw JSON loading from real files, staging failures, landing quarantine and
the file inventory."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from types import SimpleNamespace

import pytest

from strata.sources import inventory, raw_json
from strata.sources.tables import read_table, workspace_root


def write_files(root: str, files: dict[str, list[str]]) -> None:
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_round_trip_of_raw_lines_through_files(spark, sf001):
    raw = read_table(spark, sf001, "raw_json_lines")
    rows = raw.collect()
    files: dict[str, dict[int, str]] = {}
    for r in rows:
        files.setdefault(r.path, {})[r.line_no] = r.line
    root = tempfile.mkdtemp(prefix="strata-raw-")
    # The table holds a sample of each file's lines; gaps get filler lines so
    # every kept line lands on its own line number.
    write_files(root, {p: [v.get(i, "{}") for i in range(1, max(v) + 1)] for p, v in files.items()})
    back = raw_json.raw_lines_from_files(spark, root)
    kept = back.join(raw.select("path", "line_no"), ["path", "line_no"], "left_semi")
    assert sorted(tuple(r) for r in kept.collect()) == sorted((r.path, r.line_no, r.line) for r in rows)
    assert back.count() == sum(max(v) for v in files.values())


# Event lines below are made up for the test.
def _event(**over):
    base = {"artist": "A", "auth": "Logged In", "firstName": "F", "gender": "M", "itemInSession": 1,
            "lastName": "L", "length": 200.5, "level": "free", "location": "Here", "method": "PUT",
            "page": "NextSong", "registration": 1.5e12, "sessionId": 3, "song": "S", "status": 200,
            "ts": 1541903636796, "userAgent": "UA", "userId": 7}
    base.update(over)
    return json.dumps(base)


def test_staging_events_types_and_text_numbers(spark):
    lines = [_event(), _event(userId="39"), _event(userId=""), _event(extra="ignored"),
             json.dumps({"page": "Home", "ts": 1})]
    raw = spark.createDataFrame(
        [(f"log_data/2018/11/x.json", i + 1, line) for i, line in enumerate(lines)], "path STRING, line_no INT, line STRING"
    )
    got = raw_json.load_staging_events(raw).collect()
    assert [r.userId for r in got] == [7, 39, None, 7, None]
    assert got[0].ts == dt.datetime(2018, 11, 11, 2, 33, 56, 796000)
    assert got[4].artist is None and got[4].page == "Home"


def test_paths_fill_columns_of_other_names(spark):
    raw = spark.createDataFrame(
        [("log_data/a.json", 1, '{"who": {"id": "7", "name": "F"}, "at": 1000, "Song": "S"}'), ("log_data/a.json", 2, "{}")],
        "path STRING, line_no INT, line STRING",
    )
    columns = "user_id INT, first_name STRING, start_time TIMESTAMP_NTZ, song STRING"
    paths = ["$.who.id", "$['who']['name']", "$.at", "$.song"]
    got = {tuple(r) for r in raw_json.load_events_by_paths(raw, paths, columns).collect()}
    assert got == {(7, "F", dt.datetime(1970, 1, 1, 0, 0, 1), None), (None, None, None, None)}
    with pytest.raises(ValueError):
        raw_json.load_events_by_paths(raw, paths[:3], columns)


def test_path_list_loads_the_same_events(spark, sf001):
    from strata.jobs import ingest_jobs

    by_path = ingest_jobs.load_events_by_path_list(spark, sf001)
    staged = ingest_jobs.load_staging_events(spark, sf001)
    assert by_path.count() == staged.count() and by_path.exceptAll(staged).isEmpty()


@pytest.mark.parametrize("bad", ['{"ts": 1', _event(userId="abc")])
def test_staging_load_fails_on_bad_line(spark, bad):
    raw = spark.createDataFrame(
        [("log_data/a.json", 1, _event()), ("log_data/a.json", 2, bad)], "path STRING, line_no INT, line STRING"
    )
    with pytest.raises(Exception):
        raw_json.load_staging_events(raw).count()


def test_landing_quarantines_instead_of_failing(spark):
    # Readings are made up for the test; line 3 is deliberately truncated.
    lines = ['{"user": "u@x", "timeStamp": 100, "x": "0.5", "y": 1, "z": 2}',
             '{"USER": "v@x", "timestamp": 200, "x": 1, "y": "", "z": 2, "extra": 1}',
             '{"user": "w@x", "timestamp": 3']
    raw = spark.createDataFrame(
        [("accelerometer/landing/a.json", i + 1, line) for i, line in enumerate(lines)],
        "path STRING, line_no INT, line STRING",
    )
    got = [tuple(r) for r in raw_json.load_accelerometer_landing(raw).collect()]
    assert got == [("u@x", 100, 0.5, 1.0, 2.0), ("v@x", 200, 1.0, None, 2.0)]
    q = [tuple(r) for r in raw_json.quarantine(raw, raw_json.ACCELEROMETER_PREFIX).collect()]
    assert q == [("accelerometer/landing/a.json", 3, "accelerometer")]


def test_listing_files_and_inventory(spark):
    root = tempfile.mkdtemp(prefix="strata-inv-")
    write_files(root, {"log_data/2018/11/a.json": ["{}"], "song_data/A/B/C/b.json": ["{}", "{}"],
                       "log_data/_SUCCESS": [""], "log_data/.hidden/c.json": ["{}"]})
    open(os.path.join(root, "song_data", "empty.json"), "w").close()
    listing = inventory.list_files(spark, root)
    # Spark's file index itself leaves out marker, hidden and empty files.
    assert sorted(r.path for r in listing.collect()) == ["log_data/2018/11/a.json", "song_data/A/B/C/b.json"]
    inv = {r.source: (r.file_count, r.total_bytes) for r in inventory.source_inventory(listing).collect()}
    assert inv == {"log_data": (1, 3), "song_data": (1, 6), None: (2, 9)}
    # Listings from an object store do include them; the inventory skips them.
    store = spark.createDataFrame(
        [("log_data/a.json", 10), ("log_data/_SUCCESS", 0), ("log_data/_temporary/x", 5),
         ("song_data/.x/y.json", 7), ("song_data/A/b.json", 1048576 * 3 // 2), ("song_data/z.json", 0)],
        "path STRING, length BIGINT",
    )
    got = {r.source: tuple(r)[1:] for r in inventory.source_inventory(store).collect()}
    assert got == {"log_data": (1, 10, 0.0), "song_data": (1, 1572864, 1.5), None: (2, 1572874, 1.5)}


def test_empty_typed_tables_take_appends(spark):
    from strata.schemas import SONGPLAYS_DDL, struct
    from strata.sources import ddl
    from strata.sources.sinks import append_parquet

    root = tempfile.mkdtemp(prefix="strata-ddl-")
    names = ddl.create_empty_tables(spark, "ddl_db", root)
    assert names == [f"ddl_db.{n}" for n in ddl.WAREHOUSE_TABLES]
    fact = spark.table("ddl_db.songplays")
    assert fact.schema == struct(SONGPLAYS_DDL) and fact.count() == 0
    row = spark.createDataFrame(
        [(7, dt.datetime(2018, 11, 1, 21, 1, 46), "8", "free", "S1", "A1", "139", "loc", "agent")],
        "songplay_id INT, start_time TIMESTAMP_NTZ, user_id STRING, level STRING, song_id STRING, "
        "artist_id STRING, session_id STRING, location STRING, user_agent STRING",
    )
    append_parquet(row, f"{root}/songplays", struct(SONGPLAYS_DDL))
    spark.catalog.refreshTable("ddl_db.songplays")
    assert [tuple(r)[:3] for r in spark.table("ddl_db.songplays").collect()] == [
        (7, dt.datetime(2018, 11, 1, 21, 1, 46), 8)
    ]
    # Creating again replaces the registrations rather than failing.
    ddl.create_empty_tables(spark, "ddl_db", tempfile.mkdtemp(prefix="strata-ddl-"))
    assert spark.table("ddl_db.songplays").count() == 0


def test_json_folder_exposed_as_typed_table(spark):
    from strata.schemas import STEP_TRAINER_DDL
    from strata.sources import ddl

    root = tempfile.mkdtemp(prefix="strata-json-table-")
    write_files(root, {
        "2022/01/a.json": [json.dumps({"sensorReadingTime": 1, "serialNumber": "s1", "distanceFromObject": 5})],
        "2022/02/b.json": [json.dumps({"sensorReadingTime": 2, "serialNumber": "s2", "extra": True}),
                           json.dumps({"sensorReadingTime": 3, "serialNumber": "s3", "distanceFromObject": 7})],
    })
    name = ddl.expose_json_folder(spark, "ddl_json_db", "step_trainer_landing", root, STEP_TRAINER_DDL)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == [(1, "s1", 5), (2, "s2", None), (3, "s3", 7)]
    # A second call keeps the existing table.
    ddl.expose_json_folder(spark, "ddl_json_db", "step_trainer_landing", "/nonexistent", STEP_TRAINER_DDL)
    assert spark.table(name).count() == 3


@pytest.mark.parametrize(
    "master, settings, root",
    [
        ("local[2]", {}, "/warehouse/strata"),
        ("spark://host:7077", {"spark.checkpoint.dir": "/shared/"}, "/shared/strata"),
        ("spark://host:7077", {"spark.strata.workspace.dir": "/runs/", "spark.checkpoint.dir": "/shared"}, "/runs"),
        ("spark://host:7077", {}, None),
    ],
)
def test_a_cluster_must_name_a_shared_folder(master, settings, root):
    settings = {"spark.sql.warehouse.dir": "/warehouse"} | settings
    session = SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=SimpleNamespace(get=lambda k, d=None: settings.get(k, d)))
    if root:
        assert workspace_root(session) == root
    else:
        with pytest.raises(ValueError):
            workspace_root(session)
