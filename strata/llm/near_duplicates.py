"""Groups of near-duplicate texts by weighted MinHash.

Texts are sets of five-word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws a fixed number of shingles from each text so that two
texts draw the same one with a chance equal to their weighted Jaccard
similarity. Bands of several draws are bucket keys, texts that share a bucket
are compared exactly, and links at or above the threshold form groups.

A bucket with thousands of texts never becomes all its pairs. Every text is first
compared with the smallest id of its buckets. Only texts of a bucket that are not
yet in one group are then compared with each other, so no link that would join two
groups is lost. One bit of each of a thousand further draws tells most of these pairs
apart before their texts are read, and the most alike come first. Equal texts are represented by one of them
throughout.

The inverse document frequency is ``ln(1 + 1 / (share + 0.1))``, where share is
the part of all documents that have the shingle, with shares under one percent
taken as none. Wording that much of the corpus repeats counts for less, and the
common shingles, counted over all documents, are so few that every task can hold
them: at most a hundred times the shingles of an average text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.word_arrays import Hasher, Words, mixed, sliced, words_of
from strata.operators import components_of_pairs
from strata.sources.tables import checkpointed, read_table

COMMON_SHARE = 0.01
LOW48 = np.uint64((1 << 48) - 1)
BANDS, ROWS = 10, 4
TABLE_BITS = 18
SIGNATURE = [f"bits_{i}" for i in range(16)]


@cache
def _hashers() -> tuple[Hasher, Hasher]:
    return Hasher(11), Hasher(12)


def _idf(share: np.ndarray) -> np.ndarray:
    return np.log1p(1 / (share + 0.1))


@dataclass
class CommonShingles:
    """Sorted hashes of the shingles in many documents, and their shares."""

    hashes: np.ndarray
    shares: np.ndarray

    def weights(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        share = np.zeros(len(hashes))
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            share = np.where(self.hashes[at] == hashes, self.shares[at], 0.0)
        return counts * _idf(share)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, by text and then hash, with their counts. The text's
    number is in the top 16 bits. A text of fewer than ``size`` words is one
    shingle."""
    hasher, _ = _hashers()
    first, text = words.windows(size)
    short = np.flatnonzero((np.diff(words.bounds) > 0) & (np.diff(words.bounds) < size))
    starts = np.concatenate([first, words.bounds[short]])
    ends = np.concatenate([first + size, words.bounds[short + 1]])
    hashes = hasher.runs(hasher.words(words.data, words.starts, words.ends), starts, ends)
    texts = np.concatenate([text, short]).astype(np.uint64)
    return np.unique(texts << np.uint64(48) | hashes >> np.uint64(16), return_counts=True)


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, int]]:
    """The shingles of some documents at a time, and how many documents these are."""
    held, rows = [], 0
    for batch in sliced(batches, "text"):
        keys, _ = _shingles(words_of(batch.column("text")), size)
        held.append(keys & LOW48)
        rows += len(batch)
        if sum(map(len, held)) > 3_000_000:
            yield np.concatenate(held), rows
            held, rows = [], 0
    if held:
        yield np.concatenate(held), rows


def likely_shingles(texts: DataFrame, total: int, size: int) -> DataFrame:
    """``shingle``: all that may be in one percent of the ``total`` rows of ``texts(text)``.

    Each stretch of documents counts the shingles common in it. One that it leaves
    out is in fewer of its documents than the least common count there, so the
    counts of all stretches bound how many documents can have a shingle. A stretch
    of up to a hundred documents leaves none out and adds nothing to the bound."""

    def propose(batches):
        for found, rows in _stretches(batches, size):
            hashes, counts = np.unique(found, return_counts=True)
            fewest = math.ceil(COMMON_SHARE * rows)
            often = counts >= fewest
            # The row without a shingle stands for the whole stretch.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(0, hashes[often].view(np.int64)), mask=np.arange(often.sum() + 1) == 0),
                    pa.array(np.append(0, counts[often])),
                    pa.array(np.full(int(often.sum()) + 1, fewest - 1)),
                ],
                names=["shingle", "n", "unseen"],
            )

    counted = texts.mapInArrow(propose, "shingle long, n long, unseen long").groupBy("shingle")
    counted = checkpointed(counted.agg(F.sum("n").alias("n"), F.sum("unseen").alias("unseen")))
    unseen = counted.where("shingle IS NULL").agg(F.sum("unseen")).first()[0] or 0
    most = F.col("n") + unseen - F.col("unseen")
    return counted.where(F.col("shingle").isNotNull() & (most >= COMMON_SHARE * total)).select("shingle")


def common_shingles(docs: DataFrame, text: str, size: int = 5) -> CommonShingles:
    """Shingles in at least one percent of all documents, with exact shares. Only
    those that can have that share are counted everywhere."""
    texts = docs.select(F.col(text).alias("text"))
    total = texts.count()
    likely = likely_shingles(texts, total, size).toArrow()
    candidates = np.sort(likely.column(0).to_numpy().view(np.uint64))
    if not len(candidates):
        return CommonShingles(candidates, np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def count(batches):
        wanted = shared.value
        sums = np.zeros(len(wanted), dtype=np.int64)
        for found, _ in _stretches(batches, size):
            at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            sums += np.bincount(at[wanted[at] == found], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(sums)], names=["shingle", "n"])

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= COMMON_SHARE * total).toArrow().to_pydict()
    hashes = np.array(common["shingle"], dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return CommonShingles(hashes[order], np.array(common["n"], dtype=float)[order] / total)


class WeightedSampler:
    """Improved consistent weighted sampling with tabulated random variates.

    Each draw looks up the variates of a shingle by some bits of its hash; equal
    shingles get equal variates in every text."""

    def __init__(self, draws: int) -> None:
        random = np.random.default_rng(5)
        self._multipliers = random.integers(1 << 62, (1 << 64) - 1, draws, dtype=np.uint64) | np.uint64(1)
        self._rate = random.gamma(2, 1, 1 << TABLE_BITS)
        self._log_size = np.log(random.gamma(2, 1, 1 << TABLE_BITS))
        self._shift = random.random(1 << TABLE_BITS)
        self._plain = self._drawn(slice(None), np.log(_idf(np.zeros(1))))

    def _drawn(self, at, log_weight) -> tuple[np.ndarray, np.ndarray]:
        """Rank of a shingle in the draw, lowest wins, and the level of its weight."""
        rate, shift = self._rate[at], self._shift[at]
        level = np.floor(log_weight / rate + shift)
        return (self._log_size[at] - rate * (level - shift + 1)).astype(np.float32), level.astype(np.int64)

    def sample(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per text and column per draw; texts begin at ``starts`` and
        have their shingles in ascending order."""
        plain_rank, plain_level = self._plain
        special = np.flatnonzero(weights != _idf(np.zeros(1))[0])
        log_special = np.log(weights[special])
        counts = np.diff(np.append(starts, len(hashes)))
        out = np.empty((len(starts), len(self._multipliers)), dtype=np.uint64)
        scrambled = mixed(hashes)
        for k, multiplier in enumerate(self._multipliers):
            at = (scrambled * multiplier >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            rank = plain_rank[at]
            special_rank, special_level = self._drawn(at[special], log_special)
            rank[special] = special_rank
            winners = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), counts))
            first = winners[np.searchsorted(winners, starts)]  # ties go to the smallest hash
            level = plain_level[at[first]]
            if len(special):
                place = np.minimum(np.searchsorted(special, first), len(special) - 1)
                level = np.where(special[place] == first, special_level[place], level)
            out[:, k] = mixed(hashes[first] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return out


def _sketches(docs: DataFrame, common, size: int) -> DataFrame:
    """``(id, words, weight, buckets)``: a digest of the word sequence, the total
    weight and the bucket keys; null and none for a text without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(BANDS * ROWS)
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"))
            keys, counts = _shingles(words, size)
            texts, starts = np.unique(keys >> np.uint64(48), return_index=True)
            texts = texts.astype(np.int64)
            digests, totals = [None] * len(batch), np.zeros(len(batch))
            buckets: list = [None] * len(batch)
            if len(texts):
                weights = common.value.weights(keys & LOW48, counts)
                totals[texts] = np.add.reduceat(weights, starts)
                drawn = sampler.sample(keys & LOW48, weights, starts).reshape(len(texts), BANDS, ROWS)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
                for row in range(ROWS):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, row])
                both = [
                    h.runs(h.words(words.data, words.starts, words.ends), words.bounds[texts], words.bounds[texts + 1])
                    for h in _hashers()
                ]
                packed = np.column_stack(both).tobytes()
                for i, text in enumerate(texts):
                    digests[text], buckets[text] = packed[16 * i : 16 * i + 16], bands[i].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(digests, pa.binary()),
                    pa.array(totals),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                names=["id", "words", "weight", "buckets"],
            )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {id_type}, words binary, weight double, buckets array<long>")


def _signatures(texts: DataFrame, common, size: int) -> DataFrame:
    """``id`` and one bit of each of 64 draws in every column of ``SIGNATURE``, for
    texts with words. Bits agree for equal draws and for half of the others."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(64 * len(SIGNATURE))
        for batch in sliced(batches, "text", 1_000_000, 4_000):
            keys, counts = _shingles(words_of(batch.column("text")), size)
            starts = np.unique(keys >> np.uint64(48), return_index=True)[1]
            drawn = sampler.sample(keys & LOW48, common.value.weights(keys & LOW48, counts), starts)
            bits = np.packbits((drawn & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            columns = [pa.array(column) for column in np.ascontiguousarray(bits.T)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", *SIGNATURE])

    columns = ", ".join(f"{name} long" for name in SIGNATURE)
    return texts.select("id", "text").mapInArrow(sign, f"id {texts.schema['id'].dataType.simpleString()}, {columns}")


def _similar(pairs: DataFrame, texts: DataFrame, common, size: int, threshold: float) -> DataFrame:
    """The ``pairs(a, b)`` whose texts have a weighted Jaccard similarity of at
    least ``threshold``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text_a", 2_000_000):
            (keys_a, n_a), (keys_b, n_b) = (_shingles(words_of(batch.column(c)), size) for c in ("text_a", "text_b"))
            weights_a = common.value.weights(keys_a & LOW48, n_a)
            weights_b = common.value.weights(keys_b & LOW48, n_b)
            both, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)

            def summed(keys, weights, rows=len(batch)):
                return np.bincount((keys >> np.uint64(48)).astype(np.int64), weights, minlength=rows)

            shared = summed(both, np.minimum(weights_a[at_a], weights_b[at_b]))
            either = summed(keys_a, weights_a) + summed(keys_b, weights_b) - shared
            yield batch.select(["a", "b"]).filter(pa.array(shared >= threshold * either - 1e-9))

    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.schema)


def row_key(doc_id: Column, text: Column) -> Column:
    """A key, never null, for rows whose id may be null or stand with several texts.
    Keys are in the order of the ids, those without an id last."""
    return F.struct(doc_id.isNull().alias("absent"), doc_id.alias("id"), F.xxhash64(text).alias("digest"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per row of ``docs``: its id, ``group_id``, the smallest id of the
    texts reached by links of similarity ``threshold`` or more, itself included, and
    ``kept``, whether it is the one that stays.

    White space and other columns are ignored. A text that is null or has no word
    is alone in its group. Rows that repeat an id get the same group. A link at the
    threshold itself is found with a chance of 0.995, closer ones more surely.
    Rows without an id are grouped by their texts as well; ``group_id`` is null if no
    row of the group has an id, and one of its texts stays.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    if not docs.where("id IS NULL").isEmpty():
        key = row_key(F.col("id"), F.when(F.col("id").isNull(), F.col("text")))
        found = near_duplicates(docs.select(key.alias("id"), "text"), "id", "text", size, threshold)
        return found.select(F.col("id.id").alias(doc_id), F.col("group_id.id").alias("group_id"), "kept")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, "text", size))
    sketches = checkpointed(_sketches(docs, common, size))
    wordy = sketches.where("words IS NOT NULL")
    one = wordy.groupBy("words").agg(F.min(F.struct("id", "weight", "buckets")).alias("one")).select("words", "one.*")
    one = checkpointed(one)

    def split_join(rows: DataFrame, per_bucket: DataFrame) -> DataFrame:
        # A second key makes Spark shuffle both sides, so that it can split a full bucket.
        keyed = per_bucket.withColumn("k", F.hash("bucket"))
        return rows.withColumn("k", F.hash("bucket")).join(keyed, ["bucket", "k"]).drop("k")

    members = one.select("id", "weight", F.explode("buckets").alias("bucket"))
    full = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = checkpointed(split_join(members, full.drop("last")))
    texts = checkpointed(docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    pairs = members.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = checkpointed(_similar(pairs, texts, common, size, threshold))
    groups = checkpointed(components_of_pairs(links, "a", "b"))

    def with_groups(rows: DataFrame) -> DataFrame:
        found = rows.join(groups, rows["id"] == groups["node"], "left")
        return found.select(*rows.columns, F.coalesce("component", "id").alias("component"))

    apart = with_groups(members).groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = split_join(members.where("first < id"), apart.where("low < high").select("bucket"))
    left = checkpointed(left)
    signed = _signatures(texts.join(left.select("id").distinct(), "id", "left_semi"), common, size)
    left = checkpointed(left.join(signed, "id").join(one.select("id", "buckets"), "id"))
    drawn, differ = 64 * len(SIGNATURE), (1 - threshold) / 2
    # Pairs with no more differing bits than expected at the threshold mostly link, and
    # so leave few apart for the second, complete pass. There, four standard deviations
    # more bits than expected differ in one pair of 30,000 at the threshold.
    for deviations in (0, 4):
        most = drawn * differ + deviations * (drawn * differ * (1 - differ)) ** 0.5
        now = checkpointed(with_groups(left))
        a, b = now.alias("a"), now.alias("b")
        # Similarity is at most the ratio of the weights.
        could_link = (F.least("a.weight", "b.weight") >= threshold * F.greatest("a.weight", "b.weight") - 1e-9) & (
            reduce(add, (F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SIGNATURE)) <= most
        )
        across = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
        once = F.array_min(F.array_intersect("a.buckets", "b.buckets")) == F.col("a.bucket")
        rest = a.join(b, across & (F.col("a.id") < F.col("b.id")) & could_link & once)
        rest = rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        more = checkpointed(_similar(rest, texts, common, size, threshold))
        if not more.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = checkpointed(components_of_pairs(known.unionByName(more), "a", "b"))

    classes = one.join(groups, one["id"] == groups["node"], "left").select(
        F.col("words").alias("same"), F.coalesce("component", "id").alias("group_id")
    )
    group = F.coalesce("group_id", "id")
    return sketches.join(checkpointed(classes), F.col("words") == F.col("same"), "left").select(
        F.col("id").alias(doc_id), group.alias("group_id"), (F.col("id") == group).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one
    that stays."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
