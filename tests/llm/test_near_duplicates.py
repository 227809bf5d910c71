from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from strata.llm.near_duplicates import (
    WeightedSampler,
    common_shingles,
    likely_shingles,
    near_duplicate_groups,
    near_duplicates,
)
from tests.llm.conftest import prose


def shingles(text: str) -> Counter:
    words = (text or "").split()
    if 0 < len(words) < 5:
        return Counter([tuple(words)])
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_groups(texts: dict, threshold: float = 0.8) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    df = Counter(s for c in sets.values() for s in c)

    def weight(s):
        share = df[s] / len(texts)
        return np.log1p(1 / ((share if share >= 0.01 else 0) + 0.1))

    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        low = sum(weight(s) * n for s, n in (sets[a] & sets[b]).items())
        high = sum(weight(s) * n for s, n in (sets[a] | sets[b]).items())
        if high and low / high >= threshold and group[a] != group[b]:
            old, new = sorted((group[a], group[b]))[::-1]
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def changed(text: str, words: int, seed: int) -> str:
    rng, out = random.Random(seed), text.split()
    for i in rng.sample(range(len(out)), words):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


def test_groups_equal_comparing_all_pairs(spark):
    texts = {i: prose(i, 120) for i in range(60)}
    base = prose(500, 300)
    texts |= {100 + i: changed(base, 3, i) for i in range(40)}  # one large group of near copies
    texts |= {200 + i: changed(texts[i], 1, i) for i in range(20)}
    texts |= {300 + i: " ".join(prose(800, 60).split() + prose(900 + i, 80).split()) for i in range(30)}  # a shared passage
    texts |= {400: texts[3], 401: texts[3].replace(" ", "\n"), 402: "two words", 403: "two words", 404: "", 405: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.group_id for r in near_duplicates(docs).collect()}
    assert got == brute_groups(texts)


def test_odd_rows(odd_docs):
    got = {r.doc_id: r.group_id for r in near_duplicates(odd_docs).collect()}
    assert len(got) == odd_docs.count()
    assert got[103] == got[104] == 3
    assert all(got[i] == i for i in got if i not in (103, 104))
    assert near_duplicates(odd_docs.where("doc_id < 0")).count() == 0
    assert near_duplicates(odd_docs.unionByName(odd_docs)).count() == 2 * len(got)


def test_rows_without_an_id(docs_without_ids):
    rows = near_duplicates(docs_without_ids).collect()
    assert len(rows) == docs_without_ids.count()
    assert sorted((r.group_id or 0, r.kept) for r in rows if r.doc_id is None) == [(0, True), (0, True), (3, False)]
    assert all(r.group_id == (3 if r.doc_id in (103, 104) else r.doc_id) for r in rows if r.doc_id is not None)


def test_draws_agree_as_often_as_the_weighted_similarity():
    rng = np.random.default_rng(3)
    hashes = np.sort(rng.integers(0, 1 << 48, 900, dtype=np.uint64))
    a, b = rng.integers(1, 4, 900) * 2.0, rng.integers(1, 4, 900) * 2.0
    sampler = WeightedSampler(4000)
    starts = np.zeros(1, dtype=np.int64)
    agree = (sampler.sample(hashes, a, starts) == sampler.sample(hashes, b, starts)).mean()
    assert agree == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_common_shingles_have_exact_shares(spark):
    texts = [f"{prose(1, 30)} {prose(i, 50)}" if i % 4 == 0 else prose(i, 70) for i in range(400)]
    df = Counter(s for t in texts for s in set(shingles(t)))
    expected = sorted(n / 400 for n in df.values() if n >= 4)
    common = common_shingles(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), "text")
    assert sorted(common.shares) == expected and max(expected) > 0.2


def test_few_documents_per_partition_do_not_make_rare_shingles_likely(spark):
    texts = [f"{prose(1, 30)} {prose(i, 50)}" if i % 4 == 0 else prose(i, 70) for i in range(400)]
    df = Counter(s for t in texts for s in set(shingles(t)))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(20)
    assert likely_shingles(docs, 400, 5).count() == sum(n >= 4 for n in df.values())


def test_query_keeps_one_of_each_group(spark, sf001):
    rows = near_duplicate_groups(spark, sf001).collect()
    assert len(rows) == 1000
    assert sum(r.kept for r in rows) == len({r.group_id for r in rows}) < 950
