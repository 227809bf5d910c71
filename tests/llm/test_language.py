from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from strata.llm.language import best_languages, label_languages, predicted_languages, train_languages

# Short made-up samples.
ENGLISH = "the house was on the hill and they were walking there with their mother"
GERMAN = "das haus steht auf dem berg und sie gehen mit ihrer mutter durch den wald"
RUSSIAN = "дом стоит на горе и они идут туда вместе с матерью"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, n) for n, t in (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN)) for _ in range(5)]
    return train_languages(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"), "text", "lang")


def test_best_path_equals_trying_every_path():
    rng = np.random.default_rng(1)
    for lengths in ([4, 1, 6], [3], [5, 5]):
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        scores = rng.normal(size=(bounds[-1], 3)).astype(np.float32) * 3
        path = best_languages(scores, bounds, 2.0)

        def total(way, rows):
            return sum(r[w] for r, w in zip(rows, way, strict=True)) - 2 * sum(a != b for a, b in zip(way, way[1:], strict=False))

        for a, b in zip(bounds, bounds[1:], strict=False):
            best = max(total(way, scores[a:b]) for way in product(range(3), repeat=b - a))
            assert total(path[a:b], scores[a:b]) == pytest.approx(best, abs=1e-4)


def test_mixed_text_is_labelled_by_spans(spark, model):
    text = f"{ENGLISH}. {GERMAN}!\n{RUSSIAN} {RUSSIAN}"
    row = label_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model, spans=True).first()
    assert [text[s.start : s.end] for s in row.spans] == [ENGLISH, GERMAN, f"{RUSSIAN} {RUSSIAN}"]
    assert [s.language for s in row.spans] == ["en", "de", "ru"]
    assert row.found_language == "ru" and 0.3 < row.share < 0.6


def test_a_long_text_is_one_span_despite_a_foreign_word_now_and_then(spark, model):
    words = ENGLISH.split() * 800
    words[::1000] = ["und"] * len(words[::1000])
    table = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = label_languages(table, model, spans=True).first()
    assert [s.language for s in row.spans] == ["en"] and row.share == 1


def test_odd_texts(spark, odd_docs, model):
    rows = {r.doc_id: r for r in label_languages(odd_docs, model).collect()}
    assert len(rows) == odd_docs.count()
    assert all(rows[i].found_language == "und" and rows[i].share == 0 for i in (100, 101, 102))
    assert all(r.found_language in model.languages for i, r in rows.items() if i not in (100, 101, 102))
    empty = odd_docs.where("doc_id < 0")
    assert label_languages(empty, model).count() == 0
    nothing = train_languages(empty, "text", "lang")
    assert {r.found_language for r in label_languages(odd_docs, nothing).collect()} == {"und"}


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = predicted_languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 100
