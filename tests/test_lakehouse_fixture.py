"""Lakehouse zones on a hand-built set of customers and readings."""

from __future__ import annotations

import pytest

from strata.plans import lakehouse as lk
from tests.fixtures import lakehouse_inputs


@pytest.fixture(scope="module")
def zones(spark):
    customers, readings, steps = lakehouse_inputs(spark)
    ct = lk.customer_trusted(customers)
    at = lk.accelerometer_trusted(readings, ct)
    cc = lk.customer_curated(ct, at)
    st = lk.step_trainer_trusted(steps, cc)
    return dict(customers=customers, readings=readings, steps=steps, ct=ct, at=at, cc=cc, st=st)


def test_default_counts(zones):
    z = zones
    assert z["ct"].count() == 3
    assert z["at"].count() == 3
    assert z["cc"].count() == 2
    assert z["st"].count() == 4
    assert lk.machine_learning_curated(z["at"], z["st"]).count() == 4
    assert lk.step_trainer_trusted(z["steps"], z["cc"], how="semi").count() == 2


def test_after_consent_counts(zones):
    z = zones
    after = lk.readings_after_consent(z["readings"], z["ct"])
    assert [tuple(r)[:2] for r in after.collect()] == [("a", 200)]
    cc = lk.customer_curated(z["ct"], after)
    assert [r.email for r in cc.collect()] == ["a"]
    st = lk.step_trainer_trusted(z["steps"], cc)
    assert st.count() == 2
    assert lk.machine_learning_curated(after, st).count() == 1
    assert lk.readings_after_consent(z["readings"], z["ct"], inclusive=True).count() == 2


def test_training_size_is_sum_of_products(zones):
    z = zones
    prof = lk.alignment_fanout_profile(z["at"], z["st"]).collect()
    assert sum(r.pairs for r in prof) == lk.machine_learning_curated(z["at"], z["st"]).count()


def test_same_customer_pairs(zones):
    z = zones
    got = sorted((r.user, r.distanceFromObject) for r in lk.machine_learning_same_customer(z["at"], z["st"], z["cc"]).collect())
    # a and b both own N1, so each phone reading at 200 pairs with N1's reading
    # once per copy of the device row (two curated records share N1).
    assert got == [("a", 10), ("a", 10), ("b", 10), ("b", 10)]


def test_no_unconsented_email_reaches_trusted(zones):
    z = zones
    emails = {r.user for r in z["at"].collect()}
    assert emails <= {"a", "b", "d"}
    audit = {r.table_name: (r.total_rows, r.leaked_rows) for r in lk.consent_leak_audit(z["customers"], z["at"], z["st"]).collect()}
    assert audit == {"accelerometer_trusted": (3, 0), "step_trainer_trusted": (4, 0)}


def test_anonymize_drops_email(zones):
    z = zones
    anon = lk.anonymize(lk.machine_learning_curated(z["at"], z["st"]))
    assert anon.columns == ["timestamp", "x", "y", "z", "distanceFromObject"]


def test_missing_user_column_is_rejected(zones):
    with pytest.raises(ValueError):
        lk.accelerometer_trusted(zones["readings"].drop("user"), zones["ct"])


def test_device_sharing_groups(spark):
    customers, _, _ = lakehouse_inputs(spark)
    got = sorted(tuple(r) for r in lk.device_sharing_groups(customers).collect())
    assert got == [("a", "a", 2), ("b", "a", 2)]


def test_device_reading_gaps(spark):
    rows = [("s1", t) for t in (0, 200, 400, 400, 2400, 2600, 10_000)]
    rows += [("s2", 5), ("s2", 1006), (None, 0), (None, 99_999), ("s3", None), ("s3", 50_000)]
    steps = spark.createDataFrame(
        [(t, s, 1) for s, t in rows], "sensorReadingTime BIGINT, serialNumber STRING, distanceFromObject INT"
    )
    got = sorted(tuple(r) for r in lk.device_reading_gaps(steps).collect())
    assert got == [("s1", 400, 2400, 2000), ("s1", 2600, 10_000, 7400), ("s2", 5, 1006, 1001)]
    assert lk.device_reading_gaps(steps, min_gap_ms=5000).count() == 1


def test_recording_sessions(spark):
    rows = [("s1", t) for t in (0, 200, 400, 400, 2400, 2600, 10_000)]
    rows += [("s2", 5), (None, 0), ("s3", None), ("s3", 50_000)]
    steps = spark.createDataFrame(
        [(t, s, 1) for s, t in rows], "sensorReadingTime BIGINT, serialNumber STRING, distanceFromObject INT"
    )
    got = sorted(tuple(r) for r in lk.recording_sessions(steps).collect())
    assert got == [
        ("s1", 0, 400, 4, 400),
        ("s1", 2400, 2600, 2, 200),
        ("s1", 10_000, 10_000, 1, 0),
        ("s2", 5, 5, 1, 0),
        ("s3", 50_000, 50_000, 1, 0),
    ]
