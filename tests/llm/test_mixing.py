from __future__ import annotations

import re

import pytest

from strata.llm.mixing import mix_sources, source_mix


def shared(sizes: dict, weights: dict, most: float = 3) -> dict:
    """Targets by sharing the excess over and over."""
    total, fixed = sum(sizes.values()), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in fixed}
        left = total - sum(fixed.values())
        now = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        above = {s: most * sizes[s] for s in now if now[s] > most * sizes[s] + 1e-9}
        if not above:
            return fixed | now
        fixed |= above


def check(rows, docs):
    sizes, taken = {}, {}
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == len(docs)
    for d in docs:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        assert by_id[d.doc_id].size == n
        sizes[d.source] = sizes.get(d.source, 0) + n
        taken[d.source] = taken.get(d.source, 0) + by_id[d.doc_id].copies * n
        assert by_id[d.doc_id].copies <= 3
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = shared(sizes, {s: 1 + i % 3 for i, s in enumerate(names)})
    for d in docs:
        assert by_id[d.doc_id].target == pytest.approx(targets[d.source])
        assert by_id[d.doc_id].source_size == sizes[d.source]
    return targets, taken


def test_odd_rows_get_their_sources_target(odd_docs):
    rows = mix_sources(odd_docs).collect()
    check(rows, odd_docs.collect())
    again = mix_sources(odd_docs.repartition(7)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_taken_words_are_near_the_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    targets, taken = check(mix_sources(docs).collect(), docs.collect())
    for s in targets:
        assert taken[s] == pytest.approx(targets[s], rel=0.05)


def test_query_counts_repeats_and_an_empty_table_is_empty(spark, sf001, odd_docs):
    row = source_mix(spark, sf001).where("taken > size").first()
    assert row.taken % row.size == 0
    assert mix_sources(odd_docs.where("doc_id < 0")).count() == 0
