from __future__ import annotations

import zlib
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from strata.llm.hilbert import document_shards, hilbert_index, hilbert_shards, write_shards


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(spark, dims, bits):
    names = [f"c{i}" for i in range(dims)]
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=dims)), ", ".join(f"{n} int" for n in names))
    rows = sorted(cells.select(hilbert_index([F.col(n) for n in names], bits).alias("at"), *names).collect())
    assert [r.at for r in rows] == list(range(1 << bits * dims))
    for a, b in zip(rows, rows[1:], strict=False):
        assert sum(abs(x - y) for x, y in zip(a[1:], b[1:], strict=True)) == 1


def test_odd_rows_fill_shards_evenly(odd_docs, tmp_path):
    out = hilbert_shards(odd_docs, "doc_id", ["lang", "source", "size"], 5)
    rows = out.collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == odd_docs.count() and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    write_shards(odd_docs, out, "doc_id", str(tmp_path / "out"))
    back = odd_docs.sparkSession.read.parquet(str(tmp_path / "out"))
    assert {r.doc_id: r.shard for r in back.collect()} == {r.doc_id: r.shard for r in rows}
    assert hilbert_shards(odd_docs.where("doc_id < 0"), "doc_id", ["lang", "size"], 4).count() == 0


def test_shards_cover_few_values_of_each_column(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = document_shards(spark, sf001).join(docs, "doc_id").collect()
    for r in rows:
        assert r.text_crc32 == zlib.crc32(r.text.encode()) and r.size == len(r.text.encode()) + 1
    langs = [len({r.lang for r in rows if r.shard == s}) for s in range(16)]
    sources = [len({r.source for r in rows if r.shard == s}) for s in range(16)]
    assert sum(langs) / 16 < 2.5 and sum(sources) / 16 < 15
