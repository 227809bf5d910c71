"""Merged customer records, and training data without personal data."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from strata.jobs import lakehouse_jobs as lj
from strata.jobs.training_release import release_training_data
from strata.plans import lakehouse as lk
from strata.plans.training_release import training_examples
from strata.schemas import CUSTOMER_DDL


def test_spellings_of_an_email_are_one_customer(spark):
    # Customers made up for the test.
    def record(email, updated, name=None, phone=None, research=None, public=None, serial="s", registered=5):
        return (name, email, phone, None, serial, registered, updated, research, public, None)

    rows = [
        record(" Zoë@X.example\n", 10, "Zoë", "1", research=3, public=7, serial="b"),
        record("zoË@x.example", 20, "Zoe", None, research=None, public=9, serial="B", registered=4),
        record("zoë@x.example ", 20, "Anna", None, research=None, public=0, serial="b"),
        record("other@x.example", None, None, "2", research=1, serial=None),
        record(None, 30, "nobody"),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_DDL)
    got = {r.email: tuple(r)[1:] for r in lk.customer_master(df.unionByName(df)).collect()}
    assert got == {
        "zoë@x.example": ("Anna", "1", None, 4, 20, None, 0, None, ["B", "b"]),
        "other@x.example": (None, "2", None, 5, None, 1, None, None, []),
    }


def test_released_examples_equal_the_paired_readings(spark, sf001):
    windows = defaultdict(list)
    for r in lj.machine_learning_same_customer(spark, sf001).distinct().collect():
        windows[r.user, r.timestamp // 1000 * 1000].append((math.sqrt(r.x**2 + r.y**2 + r.z**2), r.distanceFromObject))
    expected = []
    for (_, start), rows in windows.items():
        sizes, far = [m for m, _ in rows], [d for _, d in rows if d is not None]
        expected.append((start, len(rows), sum(sizes) / len(sizes), min(sizes), max(sizes), sum(far) / len(far) if far else None))
    released = release_training_data(spark, sf001, "secret made up for the test")
    got = released.collect()
    values = sorted(tuple(r)[1:-1] for r in got)
    assert len(values) == len(expected) > 0
    for a, b in zip(values, sorted(expected), strict=True):
        assert a == pytest.approx(b)
    users = {user for user, _ in windows}
    assert len({r.person for r in got}) == len({(r.person, r.split) for r in got}) == len(users)
    assert not {str(v) for r in got for v in r} & users
    for split in ("train", "test"):
        assert {r.split for r in spark.table(f"strata_release.{split}").collect()} <= {split}


def test_persons_keep_their_split_and_need_the_secret(spark):
    columns = "user string, timestamp long, x float, y float, z float, distanceFromObject int"
    # Persons made up for the test.
    rows = [(f"person{i}@x.example", -1 if i else 1500, 1.0, 2.0, 2.0, None) for i in range(1000)]
    pairs = spark.createDataFrame([*rows, rows[0], (None, 1, 0.0, 0.0, 0.0, 1), ("x", None, 0.0, 0.0, 0.0, 1)], columns)
    examples = training_examples(pairs, "zebra")
    got = {r.person: r for r in examples.collect()}
    assert len(got) == 1000 and {r.mean_magnitude for r in got.values()} == {3.0}
    assert sorted({(r.window_start, r.readings) for r in got.values()}) == [(-1000, 1), (1000, 1)]
    assert 150 <= sum(r.split == "test" for r in got.values()) <= 250
    later = training_examples(pairs.limit(100), "zebra").collect()
    assert all(got[r.person].split == r.split for r in later)
    assert not {r.person for r in training_examples(pairs, "two").collect()} & set(got)
    assert "zebra" not in examples._jdf.queryExecution().toString()
    assert training_examples(pairs.limit(0), "zebra").count() == 0
    with pytest.raises(ValueError):
        training_examples(pairs, "")
