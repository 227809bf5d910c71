"""Plan shape: no Python in the hot path, no Cartesian products, filters and
column pruning reach the scans, windows over fact rows are partitioned."""

from __future__ import annotations

import pytest

from strata.jobs import lakehouse_jobs as lj
from strata.jobs import warehouse_jobs as wj

JOBS = [
    wj.top_songs, wj.hourly_activity, wj.monthly_growth, wj.top_artists_by_location,
    wj.engagement_by_level, wj.weekend_split, wj.demographics, wj.listening_geography,
    wj.duration_preference, wj.cohort_retention, wj.peak_hours, wj.top_sessions,
    wj.users_latest_level, wj.level_transitions, wj.listening_sessions_by_gap, wj.churned_users, wj.ads_per_play_by_level, wj.upgrade_funnel, wj.song_skips,
    wj.unmatched_plays, lj.accelerometer_trusted, lj.customer_curated,
    lj.step_trainer_trusted, lj.machine_learning_curated, lj.machine_learning_same_customer,
    lj.accelerometer_after_consent, lj.consent_leak_audit, lj.alignment_fanout_profile,
    lj.device_reading_gaps, lj.recording_sessions,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_song_play_filter_and_pruning_reach_the_scan(spark, sf001):
    text = plan(wj.hourly_activity(spark, sf001))
    assert "EqualTo(page,NextSong)" in text
    scan = [line for line in text.splitlines() if "listen_events" in line][0]
    for unused in ("firstName", "registration", "itemInSession", "method"):
        assert unused not in scan


def test_staging_load_parses_each_line_a_bounded_number_of_times(spark, sf001):
    # The all-or-nothing check is a filter that the optimizer pushes below the
    # parse; the parsed map must not be re-derived once per checked column.
    from strata.sources import raw_json as rj
    from strata.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_json_lines")
    for load in (rj.load_staging_events, rj.load_staging_songs):
        text = plan(load(raw))
        assert text.count("xxhash64(") <= 4, text.count("xxhash64(")


@pytest.mark.parametrize(
    "job, key",
    [
        (wj.level_transitions, "user_id"),
        (wj.song_skips, "user_id"),
        (wj.listening_sessions_by_gap, "user_id"),
        (lj.device_reading_gaps, "serialNumber"),
        (lj.recording_sessions, "serialNumber"),
    ],
    ids=lambda v: getattr(v, "__name__", v),
)
def test_ordering_jobs_build_no_per_key_window(spark, sf001, job, key):
    # A window partitioned by the user or device would put a heavy key's
    # whole history into one task; these jobs pair rows by position instead.
    text = plan(job(spark, sf001))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert not [w for w in windows if key in w], windows
