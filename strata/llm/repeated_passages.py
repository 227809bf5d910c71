"""Removing passages that repeat word for word, within and across documents.

Every text is cut into non-overlapping blocks of half a window, and the blocks are
indexed. A repeated window always has a whole block of one occurrence inside it,
so probing the index with every run of a block's length finds an anchor in each
occurrence. Around anchors, hits are extended: each full window is looked up among
the windows of all other anchored texts, and neighbouring repeated windows join to
maximal repeats, whose words are removed.

Windows travel as packed hashes, dealt into buckets of a fixed size by the hash. A
task first merges what repeats in its own stretch of documents, so a passage in
much of the corpus sends one hash per stretch. What is found goes back packed by deals
of texts, and a deal is unpacked to one row per text. Probes use 30 bits and may hit by
chance; full windows use over 64 bits, so chance does not decide.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.word_arrays import Hasher, Words, mixed, sliced, words_of
from strata.sources.tables import read_table

BYTES_PER_BUCKET = 12_000_000
ANCHOR, MANY = 1, 2  # flags in the lowest bits of a packed hash
PACKED = "bucket long, codes binary, ids binary, counts binary, stretch long"
DEALT = "deal long, codes binary, ids binary, counts binary"


@cache
def _hashers() -> tuple[Hasher, Hasher]:
    return Hasher(21), Hasher(22)


def _windows(words: Words, length: int, buckets: int, kind: type) -> tuple[np.ndarray, ...]:
    """First word, text, bucket and code of every window; a code leaves the two
    lowest bits to flags."""
    first, text = words.windows(length)
    a, b = (h.runs(h.words(words.data, words.starts, words.ends), first, first + length) for h in _hashers())
    bucket = ((b >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    return first, text, bucket, (a.astype(kind) << kind(2))


def _packed(buckets, texts, codes, ids, columns) -> pa.RecordBatch:
    """One row per bucket of entries sorted by bucket and text: its codes, the ids of
    its texts and how many codes each of them has."""
    turn = np.ones(len(codes), dtype=bool)
    turn[1:] = np.diff(buckets) != 0
    cuts = np.flatnonzero(turn | (np.diff(texts, prepend=-1) != 0))
    sizes = np.diff(np.append(cuts, len(codes)))
    rows = np.flatnonzero(turn)
    inner = np.searchsorted(cuts, rows)
    values = [_blobs(codes, rows), _blobs(ids[texts[cuts]], inner), _blobs(sizes.astype(np.int32), inner)]
    return pa.RecordBatch.from_arrays([pa.array(buckets[rows]), *values], names=columns)


def _blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The values from each start to the next as bytes."""
    raw, width = values.tobytes(), values.itemsize
    ends = np.append(starts[1:], len(values))[: len(starts)]
    return pa.array([raw[width * s : width * e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())


def _unpacked(group: pa.Table, kind: type) -> tuple[np.ndarray, ...]:
    columns = (("codes", kind), ("ids", np.int64), ("counts", np.int32))
    return tuple(np.frombuffer(b"".join(group.column(c).to_pylist()), dtype=t) for c, t in columns)


def _merged(bucket, text, code, anchor, ids, stretch) -> Iterator[pa.RecordBatch]:
    """Entries of one stretch of documents for :func:`_repeated`. What occurs once
    is asked about. What occurs more often is known to repeat: it goes once, flagged,
    to its bucket, and once per text to a negative one, where it only passes through
    with the others of its stretch."""
    columns = ["bucket", "codes", "ids", "counts"]
    kind = code.dtype.type
    order = np.lexsort((code, bucket))
    same = (np.diff(code[order]) == 0) & (np.diff(bucket[order]) == 0)
    starts = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(order)))
    many = sizes > 1
    anchored = np.add.reduceat(anchor[order].astype(np.int64), starts) > 0 if len(starts) else many
    chosen = order[starts]
    flags = anchored.astype(kind) * kind(ANCHOR) | many.astype(kind) * kind(MANY)
    asked = np.lexsort((text[chosen], bucket[chosen]))
    at = chosen[asked]
    if len(at):
        entries = _packed(bucket[at], text[at], code[at] | flags[asked], ids, columns)
        yield entries.append_column("stretch", pa.nulls(len(entries), pa.int64()))
    known = order[np.repeat(many, sizes)]
    known = known[np.lexsort((code[known], text[known], bucket[known]))]
    if len(known):
        changes = [np.diff(values[known]) != 0 for values in (bucket, text, code)]
        known = known[np.concatenate([[True], np.logical_or.reduce(changes)])]
        entries = _packed(-1 - bucket[known], text[known], code[known], ids, columns)
        yield entries.append_column("stretch", pa.array(np.full(len(entries), stretch)))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of the batches with numbers that no other task gives."""
    return enumerate(sliced(batches, "text"), TaskContext.get().partitionId() << 32)


def _marks(code: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Code, without its flags, and bucket of each window in one number."""
    return (code >> code.dtype.type(2)).astype(np.uint64) ^ bucket.astype(np.uint64) << np.uint64(40)


def _repeated(packed: DataFrame, kind: type, deals: int) -> DataFrame:
    """Which windows of which texts occur again anywhere, at least one of the
    occurrences being anchored: ``(id, found)``, a row per text."""

    def look_up(group: pa.Table) -> pa.Table:
        bucket = group.column("bucket").to_numpy()
        codes, ids, counts = _unpacked(group, kind)
        if bucket[0] >= 0:
            plain = codes >> kind(2)
            order = np.argsort(plain, kind="stable")
            starts = np.flatnonzero(np.diff(plain[order], prepend=~plain[order[:1]]) != 0)
            sizes = np.diff(np.append(starts, len(order)))
            flags = np.bitwise_or.reduceat(codes[order], starts)
            again = (sizes > 1) & (flags & kind(ANCHOR) > 0)
            hit = np.zeros(len(codes), dtype=bool)
            hit[order] = np.repeat(again, sizes)
            hit &= codes & kind(MANY) == 0  # the others are known in their own stretch
        else:
            bucket, hit = -1 - bucket, np.ones(len(codes), dtype=bool)
        texts = [len(packed) // 8 for packed in group.column("ids").to_pylist()]
        text = np.repeat(np.arange(len(ids)), counts)[hit]
        marks = _marks(codes[hit], np.repeat(bucket, texts)[text])
        deal = (mixed(ids.astype(np.uint64)) % np.uint64(deals)).astype(np.int64)[text]
        order = np.argsort(deal, kind="stable")
        return pa.Table.from_batches([_packed(deal[order], text[order], marks[order], ids, ["deal", "codes", "ids", "counts"])])

    def by_text(group: pa.Table) -> pa.Table:
        marks, ids, counts = _unpacked(group, np.uint64)
        text = np.repeat(ids, counts)
        order = np.argsort(text, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(text[order]) != 0]))
        return pa.table([pa.array(text[order][starts]), _blobs(marks[order], starts)], names=["id", "found"])

    # What is known already stays with its stretch, so no group grows with its repeats.
    own = F.when(F.col("stretch").isNull(), F.col("bucket"))
    dealt = packed.groupBy("stretch", own.alias("own")).applyInArrow(look_up, DEALT)
    return dealt.groupBy("deal").applyInArrow(by_text, "id long, found binary")


def _member(found: list[bytes | None], text: np.ndarray, bucket: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Which windows are among those found for their text."""
    hit = np.zeros(len(text), dtype=bool)
    bounds = np.searchsorted(text, np.arange(len(found) + 1))
    for i, marks in enumerate(found):
        if marks and bounds[i] < bounds[i + 1]:
            own = slice(bounds[i], bounds[i + 1])
            hit[own] = np.isin(_marks(code[own], bucket[own]), np.frombuffer(marks, dtype=np.uint64))
    return hit


def _reach(marks: np.ndarray, length: int) -> np.ndarray:
    """Positions covered by a stretch of ``length`` from any marked one."""
    upto = np.concatenate([np.zeros(length, dtype=np.int64), np.cumsum(marks)])
    return upto[length:] > upto[:-length]


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    doc_id: str = "doc_id",
    text: str = "text",
    separator: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``docs``: its id, the ``carried`` columns, ``n_words``,
    ``n_removed`` and ``kept``,
    the text without the words of any run of ``window`` words that also starts at
    another place, in the same or another document. All occurrences go.

    Words are judged on the input, not on what is left. Kept words are joined by
    ``separator``; without one, the white space after each kept word stays as it
    is. A null text has no words and an empty ``kept``. Ids are integers or null; a
    row that repeats another is a repeat of its text, too.
    """
    schema = docs.select(F.col(doc_id).cast("long"), *carried).schema
    given = F.col(doc_id).cast("long")
    others = [given.alias("given"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carried))]
    # Rows without an id are looked up by their text.
    docs = docs.select(F.coalesce(given, F.xxhash64(text)).alias("id"), F.col(text).alias("text"), *others)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BYTES_PER_BUCKET
    block = (window + 1) // 2

    schema = schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch, batch in _numbered(batches):
            words = words_of(batch.column("text"))
            first, text, bucket, code = _windows(words, block, buckets, np.uint32)
            starts_block = (first - words.bounds[text]) % block == 0
            yield from _merged(bucket, text, code, starts_block, batch.column("id").to_numpy(), stretch)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch, batch in _numbered(batches):
            batch = batch.filter(batch.column("found").is_valid())
            words = words_of(batch.column("text"))
            first, text, bucket, code = _windows(words, block, buckets, np.uint32)
            anchors = np.zeros(len(words.starts) + window, dtype=bool)
            anchors[first[_member(batch.column("found").to_pylist(), text, bucket, code)]] = True
            inside = np.concatenate([[0], np.cumsum(anchors)])
            first, text, bucket, code = _windows(words, window, buckets, np.uint64)
            near = inside[first + window - block + 1] > inside[first]
            every = np.ones(int(near.sum()), dtype=bool)
            yield from _merged(bucket[near], text[near], code[near], every, batch.column("id").to_numpy(), stretch)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"))
            found = batch.column("found").to_pylist()
            gone = np.zeros(len(words.starts), dtype=bool)
            if any(found):
                first, text, bucket, code = _windows(words, window, buckets, np.uint64)
                marks = np.zeros(len(gone), dtype=bool)
                marks[first[_member(found, text, bucket, code)]] = True
                gone = _reach(marks, window)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
            kept = []
            for i, value in enumerate(batch.column("text").to_pylist()):
                own = slice(words.bounds[i], words.bounds[i + 1])
                if separator is not None:
                    left = (value or "").encode().split()
                    kept.append(separator.encode().join(compress(left, (~gone[own]).tolist()) if removed[i] else left))
                elif removed[i]:
                    kept.append(_without(words, own, gone[own]))
                else:
                    kept.append((value or "").encode())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("given"),
                    *(batch.column(f"c{i}") for i in range(len(carried))),
                    pa.array(np.diff(words.bounds)),
                    pa.array(removed),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=schema.names,
            )

    # Both joins take all texts by id, so Spark shuffles the texts once.
    anchored = _repeated(docs.mapInArrow(probe, PACKED), np.uint32, buckets)
    repeats = _repeated(docs.join(anchored, "id", "left").mapInArrow(extend, PACKED), np.uint64, buckets)
    return docs.join(repeats, "id", "left").mapInArrow(cut, schema)


def _without(words: Words, own: slice, gone: np.ndarray) -> bytes:
    """A text's bytes from each kept word to the next word."""
    starts = words.starts[own]
    ends = np.append(starts[1:], words.ends[own][-1])
    return b"".join(words.data[s:e].tobytes() for s, e in zip(starts[~gone], ends[~gone], strict=True))


def unrepeated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its word counts before and after removal of repeated
    runs of 35 words, and a digest of the words left."""
    cleaned = remove_repeats(read_table(spark, source_dir, "documents"), separator=" ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
