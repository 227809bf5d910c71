"""Removing withdrawn customers, finding device owners and bucketed tables, on a few
customers and readings made up for the test."""

from __future__ import annotations

import pytest

from strata.jobs import colocation, lakehouse_build, lakehouse_jobs
from strata.schemas import ACCELEROMETER_DDL, CUSTOMER_DDL, STEP_TRAINER_DDL


def customer(email, serial, updated, research):
    return ("N", email, "1", None, serial, 1, updated, research, None, None)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sensors"))
    customers = [
        customer("a", "S1", 1, 10),
        customer("a", "S1", 2, None),  # withdrew with the later record
        customer("b", "S1", 1, 0),
        customer("c", "S2", 1, None),
        customer("c", "S2", 2, 5),
        customer("d", "S3", 1, None),  # never agreed
        customer(None, "S4", 1, 7),
    ]
    readings = [(u, t, 0.5, 1.0, 2.0) for u, t in [("a", 1), ("a", 2), ("b", 2), ("b", 2), ("c", 3), ("d", 3), ("x", 4), (None, 1)]]
    steps = [(1, "S1", 5), (2, "S1", 6), (2, "S1", 6), (3, "S2", 7), (9, "S3", 8), (4, "S9", 1)]
    for name, rows, ddl in [
        ("customer_landing", customers, CUSTOMER_DDL),
        ("accelerometer_landing", readings, ACCELEROMETER_DDL),
        ("step_trainer_landing", steps, STEP_TRAINER_DDL),
    ]:
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_withdrawn_customers_leave_every_table(spark, source):
    got = {r.table_name: (r.rows_before, r.rows_after) for r in lakehouse_build.purge_withdrawn_customers(spark, source).collect()}
    # Both of b's readings at time 2 meet both device readings at time 2.
    assert got == {
        "customer_trusted": (4, 3),
        "accelerometer_trusted": (5, 3),
        "customer_curated": (3, 2),
        "step_trainer_trusted": (7, 4),
        "machine_learning_curated": (15, 5),
    }
    table = spark.table(f"{lakehouse_build.LAKEHOUSE_DB}.accelerometer_trusted")
    assert {r.user for r in table.collect()} == {"b", "c"}


def test_device_owner_has_most_readings_at_its_times(spark, source):
    got = {r.serialNumber: tuple(r)[1:] for r in lakehouse_jobs.device_owners(spark, source).collect()}
    assert got == {
        "S1": ("a", 2, 2, True),
        "S2": ("c", 1, 1, True),  # d ties; the smaller email wins
        "S3": (None, 1, 0, False),
        "S9": ("x", 1, 1, False),
    }


def test_bucketed_pairs_join_without_redistribution(spark, source):
    rows = colocation.colocate_sensor_tables(spark, source, buckets=4).collect()
    assert {r.table_name: (r.join_column, r.row_count) for r in rows} == {
        "accelerometer_landing": ("user", 8),
        "customer_trusted": ("email", 4),
        "accelerometer_trusted": ("timestamp", 5),
        "step_trainer_landing": ("serialNumber", 6),
        "customer_curated": ("serialNumber", 3),
        "step_trainer_trusted": ("sensorReadingTime", 7),
    }
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a, s = (spark.table(f"{colocation.COLOCATED_DB}.{t}") for t in ("accelerometer_trusted", "step_trainer_trusted"))
        plan = a.join(s, a["timestamp"] == s["sensorReadingTime"])._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
