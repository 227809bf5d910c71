"""Token counts of texts under a byte-level BPE vocabulary, without the tokens.

A piece of text starts as a linked list of its bytes. A heap holds the pairs of
neighbours that may merge; the pair of the lowest rank merges first, the leftmost of
equals, and its new neighbours enter the heap. The count is the number of bytes less
the number of merges, so token ids are never looked up or kept, and a piece of n
bytes takes n log n steps however long it is.

Texts stay in their partitions; nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import pre_tokenizers

from strata.llm.byte_bpe import SPLIT_PATTERN
from strata.llm.word_arrays import sliced
from strata.sources.tables import read_table

REMEMBERED = 400_000
LIMIT = 1024


@dataclass
class Merges:
    """``pairs`` maps two symbols to the rank of their merge and the symbol it makes;
    ``first`` is the symbol of each byte, ``special`` the strings that are one token
    wherever they stand."""

    pairs: dict[tuple[int, int], tuple[int, int]]
    first: list[int]
    special: list[str]


def read_merges(path: str) -> Merges:
    """The merges of a byte-level BPE file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    model, added = described["model"], described["added_tokens"]
    before = described["pre_tokenizer"] or {}
    plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
    if model["type"] != "BPE" or not plain or described["normalizer"] or model["ignore_merges"]:
        raise ValueError(f"not a plain byte-level BPE: {path}")
    if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"added tokens that take in their surroundings: {path}")
    vocabulary = model["vocab"]
    pairs = {}
    for rank, (left, right) in enumerate(model["merges"]):
        pairs[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
    # The file writes a byte as a printable character: itself, or the next one from 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return Merges(pairs, [vocabulary[letters[b]] for b in range(256)], [token["content"] for token in added])


def tokens_left(piece: bytes, merges: Merges) -> int:
    """How many tokens ``piece`` has once no more neighbours merge."""
    pairs = merges.pairs
    symbols = [merges.first[b] for b in piece]
    left, end = len(symbols), len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    waiting = []
    for at, pair in enumerate(zip(symbols, symbols[1:], strict=False)):
        if pair in pairs:
            waiting.append((pairs[pair][0], at, pair))
    heapify(waiting)
    while waiting:
        _, at, pair = heappop(waiting)
        other = after[at]
        if other == end or (symbols[at], symbols[other]) != pair:
            continue  # one of them has merged meanwhile
        symbols[at], symbols[other] = pairs[pair][1], -1
        left -= 1
        after[at] = following = after[other]
        if following < end:
            before[following] = at
        for start, stop in ((before[at], at), (at, following)):
            if start >= 0 and stop < end:
                pair = (symbols[start], symbols[stop])
                if pair in pairs:
                    heappush(waiting, (pairs[pair][0], start, pair))
    return left


class PieceCounts(dict):
    """Token count of each piece of text; remembers up to a fixed number of them."""

    def __init__(self, merges: Merges) -> None:
        super().__init__()
        self._merges = merges

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = tokens_left(piece.encode(), self._merges)
        if len(piece) < 100:
            self[piece] = count
        return count


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text: str = "text", carried: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """One row per row of ``docs``: the ``carried`` columns and ``n_tokens``, the number
    of tokens of the whole ``text`` without begin, end or padding tokens.

    Special strings inside a text count as one token each. A null or empty text has
    none. Repeated rows stay, and no other column of ``docs`` matters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_merges(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, whole = PieceCounts(shared.value), regex.compile(SPLIT_PATTERN)
        special = regex.compile("|".join(map(regex.escape, shared.value.special)) or r"(?!)")
        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

        def pieces(part: str) -> list[str]:
            # Whether a character newer than this Python's tables is a letter depends on
            # the Unicode version, so the library itself splits such texts.
            if part.isascii() or all(unicodedata.category(c) != "Cn" for c in set(part)):
                return whole.findall(part)
            return [part[start:end] for _, (start, end) in splitter.pre_tokenize_str(part)]

        for batch in sliced(batches, "text"):
            found = []
            for value in batch.column("text"):
                parts = special.split(value.as_py() or "")
                found.append(len(parts) - 1 + sum(sum(map(counts.__getitem__, pieces(part))) for part in parts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], names=schema.names)

    schema = StructType(docs.select(*carried).schema.fields).add("n_tokens", "long")
    renamed = [F.col(c).alias(f"c{i}") for i, c in enumerate(carried)]
    return docs.select(*renamed, F.col(text).alias("text")).mapInArrow(count, schema)


def tokenizer_file(folder: str | None = None) -> str:
    """The English byte-level BPE file in ``folder``, by default that of the
    TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a context of 1,024."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(sized, tokenizer_file(), carried=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
