from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from strata.llm.token_counts import (
    count_tokens,
    document_token_counts,
    read_merges,
    tokenizer_file,
    tokens_left,
)
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def counted_by_library(library, texts):
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark, library):
    newer = "\u088f\u0c5c\ua7ce\ua7f1\U00010940\U000323b0"  # letters since Unicode 16 or 17
    texts = [
        None, "", " ", "\n\n  x  ", "aaaaaaaaaaaaaaaa", "It's they'll 123 4567!?  ", "中文 слово \U0001f600 é́ \x1c\x85 z",
        "one<|endoftext|>two <|endoftext|>", "<|endoftext|>", "<|endoftext", prose(1, 3_000), "x" * 20_000,
        "".join(chr(97 + i * i % 26) for i in range(30_000)), " " * 5_000, f"a{newer}1", " ".join(f"a{c}1" for c in newer),
    ]
    rows = [(i, t, "n", -1) for i, t in enumerate(texts)] + [(0, texts[10], "again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, c0 string, n_tokens int").repartition(3)
    found = sorted((r.doc_id, r.n_tokens) for r in count_tokens(docs, tokenizer_file()).collect())
    expected = counted_by_library(library, [r[1] for r in rows])
    assert found == sorted((r[0], n) for r, n in zip(rows, expected, strict=True))
    assert count_tokens(docs.where("doc_id < 0"), tokenizer_file()).count() == 0


def test_merging_equals_rescanning_for_the_best_pair():
    merges = read_merges(tokenizer_file())

    def rescanned(piece):
        symbols = [merges.first[b] for b in piece]
        while True:
            ranked = [(merges.pairs[p][0], i) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)) if p in merges.pairs]
            if not ranked:
                return len(symbols)
            at = min(ranked)[1]
            symbols[at : at + 2] = [merges.pairs[symbols[at], symbols[at + 1]][1]]

    for seed in range(60):
        piece = prose(seed, 8).replace(" ", "").encode()
        assert tokens_left(piece, merges) == rescanned(piece)


def test_every_document(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    expected = dict(zip(texts, counted_by_library(library, texts.values()), strict=True))
    rows = document_token_counts(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_bytes, r.n_tokens) == (len((texts[r.doc_id] or "").encode()), expected[r.doc_id])
        assert r.over_limit == (r.n_tokens > 1024)
