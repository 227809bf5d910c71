"""Whole-pipeline behaviour: reruns, failed publishes, clustering, catalog
crawling and incremental appends, on real files in the test workspace."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from strata.jobs import warehouse_build as wb
from strata.jobs.star import staged_inputs
from strata.plans import warehouse as wh
from strata.sources.catalog import crawl_zones
from strata.sources.sinks import write_parquet
from strata.sources.tables import read_table, session_setting
from tests.fixtures import warehouse_inputs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_warehouse_rerun_gives_same_rows_and_keys(spark, sf001):
    events, songs = read_table(spark, sf001, "listen_events"), read_table(spark, sf001, "song_catalog")
    first = wb.publish_warehouse(spark, events, songs, database="wh_rerun")
    a = _rows(first["songplays"])
    second = wb.publish_warehouse(spark, events, songs, database="wh_rerun")
    assert _rows(second["songplays"]) == a
    assert _rows(spark.table("wh_rerun.songplays")) == a
    assert {t.name for t in spark.catalog.listTables("wh_rerun")} == {
        "staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"
    }


def test_fact_files_cover_disjoint_time_ranges(spark, sf001):
    events, songs = staged_inputs(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="strata-fact-"), "songplays")
    # Small inputs would be merged into one partition; keep several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = wb.write_clustered_fact(wh.songplays(events, songs).repartition(5), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(
        F.min("start_time").alias("lo"), F.max("start_time").alias("hi")
    ).orderBy("lo").collect()
    assert len(per_file) > 1
    for prev, nxt in zip(per_file, per_file[1:]):
        assert prev.hi <= nxt.lo
    ordered = back.select(F.input_file_name().alias("f"), "start_time").collect()
    by_file = {}
    for r in ordered:
        by_file.setdefault(r.f, []).append(r.start_time)
    assert all(v == sorted(v) for v in by_file.values())


def test_crawl_creates_updates_and_deprecates(spark):
    root = tempfile.mkdtemp(prefix="strata-crawl-")
    write_parquet(spark.createDataFrame([(1, "a")], "id INT, v STRING"), f"{root}/trusted/t1")
    write_parquet(spark.createDataFrame([(2,)], "id INT"), f"{root}/curated/t2")
    first = {r.table_name: r.action for r in crawl_zones(spark, root, "crawl_db").collect()}
    assert first == {"t1": "created", "t2": "created"}
    # t1 gains a column; t2's folder is gone in the next root.
    spark.createDataFrame([(3, "b", 1.5)], "id INT, v STRING, w DOUBLE").write.mode("append").parquet(f"{root}/trusted/t1")
    root2 = tempfile.mkdtemp(prefix="strata-crawl-")
    spark.read.option("mergeSchema", "true").parquet(f"{root}/trusted/t1").write.parquet(f"{root2}/trusted/t1")
    second = {r.table_name: r.action for r in crawl_zones(spark, root2, "crawl_db").collect()}
    assert second == {"t1": "updated", "t2": "deprecated"}
    assert "w" in spark.table("crawl_db.t1").columns
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES crawl_db.t2").collect()}
    assert props.get("deprecated") == "true"


def test_incremental_append_keeps_earlier_ids(spark):
    events, songs = warehouse_inputs(spark)
    ev, so = wh.stage_events(events), wh.stage_songs(songs)
    path = os.path.join(tempfile.mkdtemp(prefix="strata-inc-"), "songplays")
    month = F.year("ts") * 100 + F.month("ts")
    for m in (201811, 201812, 201901):
        wb.append_songplays_batch(spark, path, ev.where(month == m), so)
        if m == 201811:
            first = _rows(spark.read.parquet(path))
    final = spark.read.parquet(path)
    assert sorted(r.songplay_id for r in final.collect()) == [0, 1, 2, 3]
    assert set(first) <= set(_rows(final))
    by_month = final.groupBy(F.year("start_time") * 100 + F.month("start_time")).agg(
        F.min("songplay_id").alias("lo"), F.max("songplay_id").alias("hi")
    ).orderBy("lo").collect()
    assert all(a.hi < b.lo for a, b in zip(by_month, by_month[1:]))


def test_keys_are_counted_in_parts_that_a_task_can_hold(spark):
    per_key = spark.range(3_000_000).groupBy(F.xxhash64("id")).count()
    # Without this setting Spark makes small parts of small tables whatever their size limit.
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"):
        parts = wb.counted_in_small_parts(per_key.groupBy(F.spark_partition_id().alias("part")).agg(F.sum("count").alias("n")))
    assert parts.count() >= 3
    assert parts.agg(F.sum("n")).first()[0] == 3_000_000


def test_clustered_fact_keeps_the_small_parts_of_its_numbering(spark, sf001, monkeypatch):
    monkeypatch.setattr("strata.operators.surrogate._PARTITION_SIZE", "1k")
    merging = "spark.sql.adaptive.coalescePartitions"
    with session_setting(spark, f"{merging}.parallelismFirst", "false"), session_setting(spark, f"{merging}.minPartitionSize", "1k"):
        fact = wb.cluster_fact_by_time(spark, sf001)
    ranges = fact.groupBy(F.input_file_name()).agg(F.min("start_time").alias("a"), F.max("start_time").alias("b"))
    ranges = sorted((r.a, r.b) for r in ranges.collect())
    assert len(ranges) > 1 and all(b <= a for (_, b), (a, _) in zip(ranges, ranges[1:]))


def test_published_tables_are_built_in_parts_that_a_task_can_hold(spark, sf001, monkeypatch):
    monkeypatch.setattr(wb, "_BUILT_SIZE", "1k")
    merging = "spark.sql.adaptive.coalescePartitions"
    with session_setting(spark, f"{merging}.parallelismFirst", "false"), session_setting(spark, f"{merging}.minPartitionSize", "1k"):
        tables = wb.publish_warehouse(spark, read_table(spark, sf001, "listen_events"), read_table(spark, sf001, "song_catalog"), "small_parts")
    assert tables["time"].select(F.input_file_name()).distinct().count() > 1


def test_reports_are_computed_in_parts_that_a_task_can_hold(spark, sf001, monkeypatch):
    monkeypatch.setattr(wb, "_BUILT_SIZE", "1k")
    monkeypatch.setattr(wb, "REPORTS", {"plays_by_time": lambda t: t["songplays"].groupBy("start_time").count()})
    merging = "spark.sql.adaptive.coalescePartitions"
    with session_setting(spark, f"{merging}.parallelismFirst", "false"), session_setting(spark, f"{merging}.minPartitionSize", "1k"):
        wb.publish_reports(spark, sf001)
    report = spark.table(f"{wb.REPORTS_DB}.plays_by_time")
    assert report.select(F.input_file_name()).distinct().count() > 1
    spark.sql(f"DROP TABLE {wb.REPORTS_DB}.plays_by_time")
