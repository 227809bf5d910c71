"""Surrogate keys, gating, previous rows and connected components against
brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.gating import gate_by_key, semi_gate
from strata.operators.ordering import with_previous
from strata.operators.surrogate import with_dense_id
from strata.sources.tables import session_setting


def test_dense_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    a = with_dense_id(df.repartition(7), ["g", "k"], "rid", start=10)
    b = with_dense_id(df.coalesce(1), ["g", "k"], "rid", start=10)
    ra = {(r.g, r.k): r.rid for r in a.collect()}
    rb = {(r.g, r.k): r.rid for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(10, 5010))
    expected = {key: i + 10 for i, key in enumerate(sorted(ra))}
    assert ra == expected


def test_gates_match_plain_joins(spark):
    rows = spark.createDataFrame([(k % 5 if k % 7 else None, k) for k in range(60)], "key INT, v INT")
    gate = spark.createDataFrame([(k % 4,) for k in range(9)] + [(None,)], "gk INT")
    plain = rows.join(gate, rows.key == gate.gk).select("key", "v")
    assert sorted(gate_by_key(rows, gate, "key", "gk").collect()) == sorted(plain.collect())
    semi = rows.join(gate, rows.key == gate.gk, "left_semi")
    assert sorted(semi_gate(rows, gate, "key", "gk").collect()) == sorted(semi.collect())


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        find(n)
        by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # A long chain forces several propagation rounds.
    edges = [(f"n{i:03d}", f"s{i}") for i in range(30)] + [(f"n{i + 1:03d}", f"s{i}") for i in range(30)]
    edges += [(f"m{rng.randrange(80):03d}", f"t{rng.randrange(40)}") for _ in range(120)]
    df = spark.createDataFrame(edges, "node STRING, link STRING")
    got = {r.node: r.component for r in connected_components(df, "node", "link").collect()}
    assert got == _brute_components(edges)


def test_previous_row_matches_window_lag(spark):
    rng = random.Random(11)
    # One hot key with most rows (split over many range partitions), small
    # keys, a null key group, repeated rows and repeated times within a key.
    rows = [("hot", rng.randrange(400), rng.choice("ab")) for _ in range(3000)]
    rows += [(f"k{rng.randrange(30)}", rng.randrange(50), rng.choice("ab")) for _ in range(600)]
    rows += [(None, rng.randrange(20), rng.choice("ab")) for _ in range(40)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "key STRING, t INT, v STRING").repartition(6)
    got = with_previous(df, ["key"], ["t"], ["v"])
    lag = F.lag("v").over(Window.partitionBy("key").orderBy("t", "v"))
    expected = df.select("key", "t", "v", lag.alias("previous_v"))
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
    assert got.where(F.col("previous_v").isNull()).count() == 32


def _brute_sessions(rows, gap):
    by_key = {}
    for key, t in rows:
        by_key.setdefault(key, []).append(t)
    out = []
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if n and t - prev > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((key, start, prev, n))
    return sorted(out, key=str)


def test_sessions_by_gap_match_brute_force(spark):
    from strata.operators.ordering import sessions_by_gap

    rng = random.Random(3)
    # A hot key with most rows, many small keys, repeated times and a null key.
    rows = [("hot", rng.randrange(20_000)) for _ in range(4000)]
    rows += [(f"k{rng.randrange(40)}", rng.randrange(2000)) for _ in range(500)]
    rows += [(None, rng.randrange(500)) for _ in range(30)]
    rows += rows[:40]
    df = spark.createDataFrame(rows, "key STRING, t INT").repartition(5)
    got = sessions_by_gap(df, ["key"], "t", [], lambda p, c: c - p > 7)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute_sessions(rows, 7)


def test_dense_ids_with_distinct_drop_repeats_like_distinct_first(spark):
    rows = [(k % 13, k % 4 if k % 5 else None) for k in range(400)]
    df = spark.createDataFrame(rows, "a INT, b INT").repartition(5)
    got = with_dense_id(df, ["a", "b"], "rid", start=3, distinct=True)
    expected = with_dense_id(df.distinct(), ["a", "b"], "rid", start=3)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert got.count() == len(set(rows))


def test_numbering_cuts_rows_into_parts_that_a_task_can_hold(spark):
    # Without this setting Spark makes small parts of small tables whatever their size limit.
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"):
        rows = with_dense_id(spark.range(3_000_000).select(F.xxhash64("id").alias("v"), F.xxhash64("id", "id").alias("w")), ["v"], "n")
    assert rows.select(F.spark_partition_id()).distinct().count() >= 3
    assert rows.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (0, 2_999_999, 3_000_000)
