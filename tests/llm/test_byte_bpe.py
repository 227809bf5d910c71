from __future__ import annotations

import random
from array import array

import pytest
import tiktoken

from strata.llm.byte_bpe import (
    SPLIT_PATTERN,
    PieceEncoder,
    decode_ids,
    encode_texts,
    halves_of,
    merge_by_rank,
    ranks_file,
    read_ranks,
    token_round_trip,
)


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(ranks_file())


@pytest.fixture(scope="module")
def reference(tokens):
    ranks = {t: i for i, t in enumerate(tokens)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_odd_texts_encode_like_merging_and_decode_back(odd_docs, reference):
    encoded = encode_texts(odd_docs, ranks_file())
    for r in decode_ids(encoded, ranks_file()).collect():
        assert list(array("I", r.token_ids)) == reference.encode_ordinary(r.text or "")
        assert r.decoded.decode() == (r.text or "")
    assert encode_texts(odd_docs.where("doc_id < 0"), ranks_file()).count() == 0


def test_every_character_and_random_pieces_match(tokens, reference):
    encoder = PieceEncoder(tokens, halves_of(tokens))
    rng = random.Random(5)
    pieces = ["".join(rng.choices("etaoinsräéß", k=rng.randint(2, 60))) for _ in range(3000)]
    pieces += ["a" * 3000, "中" * 700, "\x00\x1c", "́" * 9]
    for piece in pieces:
        assert encoder.tokens(piece.encode()) == reference._encode_single_piece(piece), piece


def test_small_vocabularies_with_awkward_merges():
    # Every order of merges over two letters, against merging by rank itself.
    rng = random.Random(2)
    for _ in range(60):
        made = [b"a", b"b"]
        while len(made) < 9:
            token = rng.choice(made) + rng.choice(made)
            ranks = {t: i for i, t in enumerate(made)}
            if token not in made and len(merge_by_rank(token, ranks, len(made))) == 2:
                made.append(token)
        ranks = {t: i for i, t in enumerate(made)}
        encoder = PieceEncoder(made, halves_of(made))
        for _ in range(40):
            piece = bytes(rng.choices(b"ab", k=rng.randint(1, 14)))
            whole = [ranks[piece]] if piece in ranks else None
            assert encoder.tokens(piece) == (whole or [ranks[p] for p in merge_by_rank(piece, ranks, len(made))])


def test_query_counts_ids(spark, sf001, reference):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(token_round_trip(spark, sf001), "doc_id")
    for r in docs.limit(50).collect():
        assert r.n_tokens == len(reference.encode_ordinary(r.text))
