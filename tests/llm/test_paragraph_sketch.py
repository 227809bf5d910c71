from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from strata.llm.paragraph_sketch import differing_digests, edit_likeness, likeness, paragraph_digests, recovered, with_next
from strata.sources.tables import session_setting
from tests.llm.conftest import prose


def jaccard(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b)) if a or b else 1


def test_peeling_recovers_the_differing_paragraphs(spark):
    rows = [(i, "\n".join(f"p{k}" for k in range(n)), "\n".join(f"p{k}" for k in range(skip, n + more)))
            for i, (n, skip, more) in enumerate([(5, 0, 0), (5, 1, 0), (9, 3, 4), (0, 0, 0), (0, 0, 7), (60, 30, 30), (3_000, 0, 500)])]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    digests = df.select("*", paragraph_digests(F.col("a")).alias("x"), paragraph_digests(F.col("b")).alias("y"))
    for r in differing_digests(digests.where("id < 6"), "x", "y").collect():
        assert set(r.found) == set(r.x) ^ set(r.y) and len(r.found) == len(set(r.found))
    out = {r.id: r.likeness for r in likeness(digests, ["id"], "x", "y").collect()}
    assert out == {r.id: pytest.approx(jaccard(r.x, r.y)) for r in digests.collect() if r.x or r.y}


def test_a_text_of_one_line_is_like_its_edited_text(spark, tmp_path):
    rows = [(i, prose(i, 900).replace("\n", "")) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = edit_likeness(spark, str(tmp_path)).collect()
    assert len(found) == 40 and all(r.near_edited > r.near_next for r in found)
    assert sum(r.near_edited for r in found) / 40 == pytest.approx(1 / 3, abs=0.05)


def test_next_row_with_uneven_keys(spark):
    ids = [*range(0, 5000, 2), 10**12, 10**15, -7]
    df = spark.createDataFrame([(i, f"{i:>20}") for i in ids], "id long, text string").repartition(5)
    got = {r.id: r.edited for r in with_next(df, "id").collect()}
    order = sorted(ids, reverse=True)
    assert got == {a: f"{a:>20}"[:10] + f"{b:>20}"[:10] for a, b in zip(order, [*order[1:], order[0]], strict=True)}
    assert [r.edited for r in with_next(df.where("id = -7"), "id").collect()] == [" " * 20]
    assert with_next(df.where("id < -7"), "id").count() == 0


def test_texts_are_shuffled_once(spark, tmp_path, capsys):
    spark.createDataFrame([(i, prose(i, 50)) for i in range(30)], "id long, text string").write.parquet(str(tmp_path / "texts"))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        followed = with_next(spark.read.parquet(str(tmp_path / "texts")), "id")
        assert len(followed.collect()) == 30
    followed.explain()
    assert re.search(r"ReusedExchange \[id#\w+, text#", capsys.readouterr().out)


def test_rows_without_an_id_stay(spark, tmp_path):
    rows = [(1, "a\nb"), (2, "c\nd"), (2, "c\nd"), (None, "e\nf"), (None, "e\nf"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = [(r.doc_id, r.n_chars, r.near_edited) for r in edit_likeness(spark, str(tmp_path)).collect() if r.doc_id is None]
    assert sorted(got, key=str) == [(None, 0, 1.0), (None, 3, 0.5), (None, 3, 0.5)]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_query(spark, table, request):
    folder = request.getfixturevalue(table)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]], strict=True))
    rows = edit_likeness(spark, folder).collect()
    assert len(rows) == len(texts)

    pairs = [(i, texts[i], texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[following[i]][: len(texts[i]) // 2]) for i in texts]
    edits = {i: edited for i, _, edited in pairs}
    table = spark.createDataFrame(pairs, "doc_id long, text string, edited string")
    pieces = {r[0]: r[1:] for r in table.select("doc_id", paragraph_digests(F.col("text")), paragraph_digests(F.col("edited"))).collect()}
    for r, (own, edited) in ((r, pieces[r.doc_id]) for r in rows):
        text = texts[r.doc_id]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edits[r.doc_id].encode()).hexdigest()
        assert r.near_edited == pytest.approx(jaccard(own, edited))
        assert r.near_next == pytest.approx(jaccard(own, pieces[following[r.doc_id]][0]))
    same = {}
    for r in rows:
        assert same.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    # The returned fingerprints alone give back all digests.
    sections = [(r.doc_id, [int(c, 16) - (int(c, 16) >> 63 << 64) for c in map("".join, zip(*[iter(part.split("=")[1])] * 16, strict=True))])
                for r in rows for part in r.fingerprint.split(":")[1:]]
    written = spark.createDataFrame(sections, "doc_id long, cells array<long>")
    back = {}
    for size in {len(cells) // 3 for _, cells in sections}:
        some = written.where(F.size("cells") == 3 * size).select("doc_id", recovered(F.col("cells"), size)["found"].alias("found"))
        for r in some.collect():
            back.setdefault(r.doc_id, []).extend(r.found)
    assert all(sorted(back.get(i, [])) == sorted(own) for i, (own, _) in pieces.items())
