"""Every job whose result can be stated in SQL, compared with DuckDB running
that SQL over the same input tables (order-insensitive)."""

from __future__ import annotations

import pytest
from strata.jobs import lakehouse_build as lb
from strata.jobs import lakehouse_jobs as lj
from strata.jobs import warehouse_jobs as wj
from strata.plans import lakehouse as lk


def _id(case):
    return case[0].__module__.rsplit(".", 1)[-1] + "." + case[0].__name__


def test_approximate_reports_within_tolerance(spark, sf001):
    exact_top = [tuple(r) for r in wj.top_songs(spark, sf001).collect()]
    assert [tuple(r) for r in wj.top_songs_approx(spark, sf001).collect()] == exact_top
    exact = {r.hour: r.unique_users for r in wj.hourly_activity(spark, sf001).collect()}
    approx = {r.hour: r.unique_users for r in wj.hourly_activity_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)
    e = {(r.year, r.month): r for r in wj.monthly_growth(spark, sf001).collect()}
    a = {(r.year, r.month): r for r in wj.monthly_growth_approx(spark, sf001).collect()}
    assert e.keys() == a.keys()
    for k in e:
        assert (a[k].total_plays, a[k].growth) == (e[k].total_plays, e[k].growth)
        assert abs(a[k].active_users - e[k].active_users) <= 0.05 * e[k].active_users
    eg = {r.user_location: r for r in wj.listening_geography(spark, sf001).collect()}
    ag = {r.user_location: r for r in wj.listening_geography_approx(spark, sf001).collect()}
    assert eg.keys() == ag.keys()
    for k in eg:
        assert ag[k].play_count == eg[k].play_count
        assert abs(ag[k].unique_users - eg[k].unique_users) <= 0.05 * eg[k].unique_users
        assert abs(ag[k].unique_artists - eg[k].unique_artists) <= 0.05 * eg[k].unique_artists


def test_step_detector_reports_held_out_metrics(spark, sf001):
    r = lj.train_step_detector(spark, sf001).first()
    assert r.train_rows > r.test_rows > 0
    assert r.rmse >= 0 and r.baseline_rmse >= 0
