"""Byte-level BPE encoding in linear time, and decoding.

Repeatedly merging the best pair of a long piece is slow. Here an Aho-Corasick
automaton finds the longest token at every byte of a piece (bytes map to the
Latin-1 characters of the same number), and the encoder takes longest tokens
from the left. A token is accepted only if it may follow the one before it,
that is, if merging the bytes of both by rank would leave exactly these two.
Otherwise it tries shorter tokens and, when none fits, steps back. Only one
sequence of tokens has all neighbours compatible: the one that merging by rank
gives. Answers on neighbours, and encoded pieces, are remembered by each worker
up to a fixed number.

Texts stay in their partitions; nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from strata.llm.word_arrays import sliced
from strata.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """``piece`` in parts after all merges of a rank under ``below``, lowest first."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def halves_of(tokens: list[bytes]) -> list[tuple[int, int] | None]:
    """The two tokens whose merge makes each token; None for single bytes and
    for tokens that merging never makes."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    halves = []
    for rank, token in enumerate(tokens):
        parts = merge_by_rank(token, ranks, rank) if len(token) > 1 else []
        halves.append((ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None)
    return halves


class PieceEncoder(dict):
    """Maps a piece of text to its token ids, packed as little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes], halves: list[tuple[int, int] | None]) -> None:
        super().__init__()
        self._halves = halves
        self._lengths = [len(t) for t in tokens]
        self._ranks = {t: i for i, t in enumerate(tokens)}
        self._merged = {pair: i for i, pair in enumerate(halves) if pair}
        self._packed = [i.to_bytes(4, "little") for i in range(len(tokens))]
        self._adjacent: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        reachable = {t: i for i, t in enumerate(tokens) if len(t) == 1 or halves[i]}
        for token, i in reachable.items():
            self._automaton.add_word(token.decode("latin-1"), i)
        self._automaton.make_automaton()
        self._shorter = [
            next((reachable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in reachable), None) for t in tokens
        ]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = b"".join([self._packed[i] for i in self.tokens(piece.encode())])
        if len(piece) < 100:
            self[piece] = packed
        return packed

    def _may_touch(self, left: int, right: int) -> bool:
        """Whether merging by rank keeps ``left`` and ``right`` apart.

        Follows the parts on both sides of the border as they grow from single
        bytes: the tokens break if a merge across the border comes first."""
        known = self._adjacent.get((left, right))
        if known is None:
            ends, starts = [left], [right]
            while self._halves[ends[-1]]:
                ends.append(self._halves[ends[-1]][1])
            while self._halves[starts[-1]]:
                starts.append(self._halves[starts[-1]][0])
            never = len(self._lengths)
            known = True
            while known and (len(ends) > 1 or len(starts) > 1 or (left, right) in self._merged):
                across = self._merged.get((ends[-1], starts[-1]), never)
                grow_left = ends[-2] if len(ends) > 1 else never
                grow_right = starts[-2] if len(starts) > 1 else never
                if across < grow_left and across <= grow_right and across < never:
                    known = False
                elif grow_left <= grow_right and len(ends) > 1:
                    ends.pop()
                elif len(starts) > 1:
                    starts.pop()
                else:
                    break
            if len(self._adjacent) >= 4 * REMEMBERED:
                self._adjacent.clear()
            self._adjacent[left, right] = known
        return known

    def tokens(self, piece: bytes) -> list[int]:
        whole = self._ranks.get(piece)
        if whole is not None:
            return [whole]
        lengths, shorter, adjacent = self._lengths, self._shorter, self._adjacent
        longest: list[int | None] = [None] * (len(piece) + 1)
        for end, token in self._automaton.iter(piece.decode("latin-1")):
            # Matches come by their end, so the last one from a start is its longest.
            longest[end + 1 - lengths[token]] = token
        dead = set()  # ends from which no way leads on
        out: list[int] = []
        at, token, last = 0, longest[0], None
        while at < len(piece):
            while token is not None:
                if at + lengths[token] not in dead:
                    fits = last is None or adjacent.get((last, token))
                    if fits or (fits is None and self._may_touch(last, token)):
                        break
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
                last = out[-1] if out else None
            else:
                out.append(token)
                at += lengths[token]
                last, token = token, longest[at]
        return out


def _with_binary(batch: pa.RecordBatch, name: str, values: list[bytes]) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c != name]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c) for c in kept), pa.array(values, pa.binary())], names=[*kept, name]
    )


def _schema(df: DataFrame, name: str) -> StructType:
    return StructType([f for f in df.schema.fields if f.name != name]).add(name, BinaryType(), True)


def encode_texts(
    docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the binary column ``ids``, as
    little-endian unsigned 32-bit integers, in place of an earlier column of
    that name. Each match of ``pattern`` is encoded separately; special tokens
    are ordinary text. A null or empty text gives no ids. Repeated rows stay.
    """
    tokens = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((tokens, halves_of(tokens)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(*shared.value)
        split = regex.compile(pattern)
        for batch in sliced(batches, text):
            values = []
            for value in batch.column(text):
                pieces = split.findall(value.as_py() or "")
                values.append(b"".join([encoder[piece] for piece in pieces]))
            yield _with_binary(batch, ids, values)

    return docs.mapInArrow(encode, _schema(docs, ids))


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids in ``ids`` stand for in the
    binary column ``decoded``; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in sliced(batches, ids):
            values = [
                b"".join([tokens[i] for i in memoryview(value.as_py() or b"").cast("I")]) for value in batch.column(ids)
            ]
            yield _with_binary(batch, decoded, values)

    return df.mapInArrow(decode, _schema(df, decoded))


def ranks_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default that of the
    TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of both."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    ids = encode_texts(docs, ranks_file()).select("doc_id", "token_ids")
    return decode_ids(ids, ranks_file()).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
