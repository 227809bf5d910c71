"""Tables that grow by batches equal a full build on all rows received so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.jobs import incremental as inc
from strata.jobs.lakehouse_jobs import Zones, landing
from strata.jobs.star import staged_inputs
from strata.plans import warehouse as wh
from strata.sources import batches


def same_bag(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_lakehouse_equals_a_full_build_after_every_batch(spark, odd, tmp_path):
    inputs = landing(spark, odd)
    # Customers come in other batches than their readings, repeats included.
    batch = {n: F.pmod(F.xxhash64(*getattr(inputs, n).columns, F.lit(n)), F.lit(3)) for n in ("customers", "readings", "steps")}

    def part(condition):
        return Zones(**{n: getattr(inputs, n).where(condition(b)) for n, b in batch.items()})

    root = str(tmp_path / "zones")
    for n in range(3):
        store = inc.lakehouse_store(spark, root, "lakehouse_updates_test")
        for _ in range(2):
            inc.update_lakehouse(store, n, part(lambda b: b == n), part(lambda b: b < n))
        so_far = part(lambda b: b <= n)
        full = {name: getattr(so_far, name) for name in list(inc.LAKEHOUSE_TABLES)[:4]}
        full["machine_learning_curated"] = inc.lk.machine_learning_curated(full["accelerometer_trusted"], full["step_trainer_trusted"])
        for name, rows in full.items():
            assert same_bag(spark.table(f"lakehouse_updates_test.{name}"), rows), (n, name)
            assert store.total(name) == rows.count()
    log = store.log()
    assert log.count() == 15 and log.where("added_rows > 0").count() > 10


def test_a_batch_without_new_songs_leaves_earlier_events_unread(spark, sf001, tmp_path):
    events, songs = staged_inputs(spark, sf001)
    month = F.date_trunc("month", "ts")
    first, second = [r[0] for r in events.select(month.alias("m")).distinct().orderBy("m").limit(2).collect()]
    none = events.limit(0), songs.limit(0)
    store = inc.warehouse_store(spark, str(tmp_path / "unread"), "unread_events")
    inc.update_warehouse(store, 1, (events.where(month == F.lit(first)), songs), none)
    unreadable = events.where(month == F.lit(first)).withColumn("song", F.when(F.col("ts").isNotNull(), F.raise_error(F.lit("read again"))).cast("string"))
    inc.update_warehouse(store, 2, (events.where(month == F.lit(second)), songs.where("year = -1")), (unreadable, songs))
    expected = wh.songplay_rows(events.where(month <= F.lit(second)), songs).count()
    assert store.total("songplays") == expected


def test_a_batch_sends_no_large_table_through_the_driver(spark, tmp_path, monkeypatch, capsys):
    write = batches.write_parquet
    monkeypatch.setattr(batches, "write_parquet", lambda rows, path: (rows.explain(), write(rows, path))[1])
    store = batches.BatchStore(spark, str(tmp_path / "joined"), "joined_batches", {"t": "id BIGINT"})
    assert store.add("t", spark.range(400_000).join(spark.range(300_000), "id")).count() == 300_000
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
