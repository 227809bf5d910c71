"""Loading real files of all sources in one job."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from strata.jobs.ingest_jobs import crawl_json_types, ingest_files
from strata.sources.raw_json import raw_lines_from_files


def write(root: Path, files: dict[str, list[str]]) -> str:
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("".join(f"{line}\n" for line in lines))
    return str(root)


def test_several_tasks_number_the_lines_of_one_file(spark, tmp_path):
    files = {"a/long.json": [f'{{"n": {i}}}' * (i % 7) for i in range(3_000)], "a/b c+d%/é.json": ["x", "", "", "y"]}
    root = write(tmp_path, files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
        lines = raw_lines_from_files(spark, root)
        tasks = spark.read.text(f"{root}/a/long.json").rdd.getNumPartitions()
        got = sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 10
    assert got == sorted((path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines))


# Made-up records; some lines are deliberately malformed.
FILES = {
    "log_data/2018/11/a.json": [json.dumps({"page": "Home", "ts": 1000, "userId": "7"})] * 2,
    "song_data/A/B/s.json": [json.dumps({"song_id": "S1", "title": "T", "year": "0"})],
    "customer/landing/c.json": [json.dumps({"email": "a@example.com"}), '{"email": "b@', "", json.dumps({"EMAIL": "c@example.com"})],
    "step_trainer/landing/deep/er/s.json": ["[1]"],
    "elsewhere/x.json": ["{}"],
}


def tables(spark):
    names = ["staging_events", "staging_songs", "customer_landing", "accelerometer_landing", "step_trainer_landing"]
    return {n: spark.table(f"ingest_test.{n}").count() for n in names}


def test_every_file_is_reported_and_a_rerun_replaces(spark, tmp_path):
    root = write(tmp_path / "first", FILES)
    for _ in range(2):
        got = sorted(map(tuple, ingest_files(spark, root, "ingest_test").collect()))
        assert got == [
            ("customer/landing/c.json", "customer_landing", 2, 2),
            ("log_data/2018/11/a.json", "staging_events", 2, 0),
            ("song_data/A/B/s.json", "staging_songs", 1, 0),
            ("step_trainer/landing/deep/er/s.json", "step_trainer_landing", 0, 1),
        ]
        assert list(tables(spark).values()) == [2, 1, 2, 0, 0]
    aside = spark.table("ingest_test.customer_landing_quarantine").select("path", "line_no")
    assert sorted(map(tuple, aside.collect())) == [("customer/landing/c.json", 2), ("customer/landing/c.json", 3)]
    # A bad song record fails the whole run, also for the logs that loaded before it.
    bad = FILES | {"song_data/A/C/t.json": ['{"year": "12d"}'], "log_data/b.json": ['{"ts": 5}']}
    with pytest.raises(Exception, match="does not convert"):
        ingest_files(spark, write(tmp_path / "second", bad), "ingest_test")
    assert list(tables(spark).values()) == [2, 1, 2, 0, 0]


def test_types_hold_the_values_of_all_files(spark, tmp_path):
    # Made-up values whose files disagree; one line is deliberately malformed.
    files = {
        "log_data/a.json": ['{"n": 1, "Big": 5, "f": 1, "t": "7", "b": true, "mix": 1, "o": {"x": 1, "x": 2}, "none": null}', '{"n": '],
        "log_data/b.json": ['{"n": -2147483648, "big": 3000000000, "f": 1.0, "b": null, "mix": "x"}', '{"huge": 12345678901234567890}'],
    }
    root = write(tmp_path, files)
    got = {r.column_name: (r.column_type, r.conflict, r.files) for r in crawl_json_types(spark, root, "crawl_types_test").collect()}
    assert got == {
        "n": ("INT", False, 2), "big": ("BIGINT", False, 2), "f": ("DOUBLE", False, 2), "t": ("STRING", False, 1),
        "b": ("BOOLEAN", False, 1), "mix": ("STRING", True, 2), "o": ("STRING", True, 1), "none": ("STRING", False, 0),
        "huge": ("DOUBLE", False, 1),
    }
    table = spark.table("crawl_types_test.staging_events")
    assert sorted(r.big for r in table.where("big IS NOT NULL").collect()) == [5, 3_000_000_000]
    assert {r.mix for r in table.collect()} == {"1", "x", None}
    # A file that comes later needs a wider column.
    write(tmp_path, {"log_data/c.json": ['{"n": 0.5}']})
    crawl_json_types(spark, root, "crawl_types_test")
    assert sorted(r.n for r in spark.table("crawl_types_test.staging_events").where("n IS NOT NULL").collect()) == [-2147483648.0, 0.5, 1.0]
