"""Misspelt songs, sensors paired by nearest time, and stored forms of the fact, each
against a plain comparison of all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.jobs import warehouse_stores as stores
from strata.jobs.star import build_star, staged_inputs
from strata.operators import near_text_pairs
from strata.plans import active_listeners as al
from strata.plans import lakehouse as lk
from strata.plans import warehouse as wh


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_no_near_pair_is_missed(spark, most):
    rng = random.Random(most)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(150)]
    a = spark.createDataFrame([(t,) for t in [*texts[:75], None]], "a string")
    b = spark.createDataFrame([(t,) for t in [*texts[75:], None]], "b string")
    met = {tuple(r) for r in near_text_pairs(a, b, "a", "b", most).collect()}
    assert met >= {(x, y) for x in texts[:75] for y in texts[75:] if distance(x, y) <= most}
    assert all(distance(x, y) <= most for x, y in met)


def test_misspelt_plays_equal_comparing_all(spark, sf001):
    events, songs = staged_inputs(spark, sf001)
    # Some plays with errors, made up for the test.
    names = [(r.title, r.artist_name) for r in songs.where("title IS NOT NULL").orderBy("title").limit(40).collect()]
    wrong = [(t[1:], a) for t, a in names[:15]] + [(t + "x", "y" + a) for t, a in names[15:30]] + [(t.upper() + "??", a + "?") for t, a in names[30:]]
    some = events.where("page = 'NextSong'").limit(1).drop("song", "artist").crossJoin(spark.createDataFrame([*wrong, (None, "x")], "song string, artist string"))
    events = events.limit(3_000).unionByName(some.select(*events.columns))
    catalog = {(r.title, r.artist_name) for r in songs.collect() if r.title is not None and r.artist_name is not None}
    expected = {}
    for r in wh.unmatched_plays(events, songs).where("song IS NOT NULL AND artist IS NOT NULL").collect():
        song, artist = r.song.strip().lower(), r.artist.strip().lower()
        near = []
        for title, name in catalog:
            t, n = title.strip().lower(), name.strip().lower()
            if abs(len(t) - len(song)) + abs(len(n) - len(artist)) <= 2 and (d := distance(song, t) + distance(artist, n)) <= 2:
                near.append((d, title.encode(), name.encode()))
        if near:
            d, title, name = min(near)
            expected[r.song, r.artist] = (r.plays, title.decode(), name.decode(), d)
        assert r.near_match == (bool(near) and min(near)[0] == 0)
    rows = wh.misspelt_plays(events, songs).collect()
    assert len(expected) >= 25 and {tuple(r[:2]): tuple(r[2:]) for r in rows} == expected and len(rows) == len(expected)


def test_nearest_times_equal_comparing_all(spark):
    rng = random.Random(4)
    phone = [(f"u{rng.randint(0, 3)}", rng.randrange(1_000, 9_000, 7), 0.0, 0.0, 1.0) for _ in range(400)]
    steps = [(rng.randrange(900, 9_200), "s", rng.randint(0, 9)) for _ in range(300)]
    phone += [("hot", 20_000, 0.0, 0.0, float(i % 2)) for i in range(60)] + [("late", 20_100, 0.0, 0.0, 0.0)]
    steps += [(20_050, "s", 1)] * 40 + [(20_051, "s", 2), (20_151, "s", 3), (20_150, "s", 4)]
    expected = []
    for at, _, d in steps:
        apart = min((abs(t - at), t) for _, t, *_ in phone)
        if apart[0] <= 50:
            expected += [(*p, at, d) for p in phone if p[1] == apart[1]]
    a = spark.createDataFrame(phone, "user string, timestamp long, x float, y float, z float")
    s = spark.createDataFrame(steps, "sensorReadingTime long, serialNumber string, distanceFromObject int")
    assert sorted(map(tuple, lk.nearest_in_time(a, s).collect())) == sorted(expected)
    exact = lk.nearest_in_time(a, s).where("timestamp = sensorReadingTime").select(*lk.TRAINING_COLUMNS)
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, lk.machine_learning_curated(a, s).collect()))


def test_summaries_answer_any_period_within_five_percent(spark, sf001, tmp_path):
    fact = build_star(spark, sf001).fact
    days = {}
    for r in fact.select(F.to_date("start_time").alias("d"), "user_id").distinct().collect():
        days.setdefault(r.d, set()).add(r.user_id)
    path = str(tmp_path / "summaries")
    cut = sorted(days)[len(days) // 2]
    for part in (F.to_date("start_time") < cut, F.to_date("start_time") >= cut):  # later days leave earlier ones as they are
        al.daily_summaries(fact.where(part)).write.mode("append").parquet(path)
    summaries = spark.read.parquet(path)

    def exact(first, last):
        return len(set().union(*[u for d, u in days.items() if first <= d <= last]) - {None})

    rows = al.active_listeners(summaries).collect()
    assert {r.activity_date for r in rows} == set(days) and len(rows) == len(days)
    for r in rows:
        for name, length in al.PERIODS.items():
            assert r[name] == pytest.approx(exact(r.activity_date - dt.timedelta(length - 1), r.activity_date), rel=0.05)
    assert al.listeners_between(summaries, min(days), max(days)) == pytest.approx(exact(min(days), max(days)), rel=0.05)


def test_fact_by_month(spark, sf001):
    fact = wh.songplays(*staged_inputs(spark, sf001))
    for _ in range(2):
        stored = stores.write_by_month(fact, "monthly_test")
    assert stored.drop("year", "month").exceptAll(fact).isEmpty() and stored.count() == fact.count()
    files = {f for f in stored.inputFiles()}
    months = stored.select("year", "month").distinct().collect()
    # A month reloaded with fewer rows replaces only itself.
    one = months[0]
    mine = (F.year("start_time") == one.year) & (F.month("start_time") == one.month)
    stores.reload_months(fact.where(mine).limit(1), "monthly_test")
    after = spark.table("monthly_test.songplays")
    assert after.count() == fact.where(~mine).count() + 1
    folder = f"/year={one.year}/month={one.month}/"
    assert {f for f in files if folder not in f} == {f for f in after.inputFiles() if folder not in f}
    # A table that names two months decides at run time which folders are read.
    wanted = spark.createDataFrame([(*m, i) for i, m in enumerate(months)], "year int, month int, n int").where("n < 2")
    wanted.write.parquet(path := f"{spark.conf.get('spark.strata.workspace.dir')}/months-{random.random()}")
    report = stores.plays_in_months(after, spark.read.parquet(path).where("n < 2").select("year", "month"))
    assert "dynamicpruning" in report._jdf.queryExecution().executedPlan().toString()
    assert report.count() == 2
