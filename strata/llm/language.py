"""Language of texts, and of the spans of mixed-language texts.

Every word gets a score per language from its letter triples. The script of the
word narrows the candidates: languages that hardly ever use it cannot win the
word. The Viterbi algorithm then finds the best sequence of languages, where
each switch costs a penalty, so a span is a stretch of text and not a word that
happens to look foreign. A text's language is the one whose spans hold the most
letters.

The model is a table of triple frequencies per language, summed by Spark from a
bounded sample of labelled rows. Texts are scored where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.word_arrays import sliced
from strata.sources.tables import read_table

UNDETERMINED = "und"
TRIPLES = 1 << 16
WORDS_AT_ONCE = 20_000
# First code point of each stretch of letters and the script it belongs to.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _script_of_letters() -> np.ndarray:
    """For each code point 1 plus the number of its script, 0 if it is no letter."""
    points = np.arange(0x110000)
    starts = [first for first, _ in SCRIPTS]
    scripts = np.array([SCRIPT_NAMES.index(name) + 1 for _, name in SCRIPTS], dtype=np.uint8)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), dtype=bool, count=0x110000)
    return np.where(letters, scripts[np.searchsorted(starts, points, side="right") - 1], 0).astype(np.uint8)


def _letter_words(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Runs of letters of some texts: the triple ending at each letter, and each
    word's first and last letter position, text number and script."""
    joined = "\n".join((t or "").lower() for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    scripts = _script_of_letters()[points]
    inside = np.concatenate([[False], scripts > 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    spelled = np.where(scripts > 0, points, 0)
    spelled = np.concatenate([[0, 0], spelled]).astype(np.uint32)
    triples = (spelled[2:] * np.uint32(0x9E3779B1)) ^ (spelled[1:-1] * np.uint32(0x85EBCA6B) >> np.uint32(3))
    triples = (triples ^ (spelled[:-2] * np.uint32(0xC2B2AE35) >> np.uint32(7))) * np.uint32(0x27D4EB2F)
    triples = (triples >> np.uint32(16)).astype(np.uint16)
    lengths = np.fromiter((len((t or "").lower()) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text = np.searchsorted(np.cumsum(lengths), starts, side="right")
    return triples, starts, ends, text, scripts[starts]


@dataclass
class LanguageModel:
    """Log probabilities of triples (rows) and scripts (rows) per language."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def train_languages(labelled: DataFrame, text: str, lang: str, most_rows: int = 20_000) -> LanguageModel:
    """A model of the languages in ``lang``, from about ``most_rows`` of its
    non-null rows, picked by a hash of the text. Without such rows it knows no
    language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = most_rows / max(most_rows, rows.count())
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            triples, starts, ends, text, scripts = _letter_words(batch.column("text").to_pylist())
            word_of_letter = np.repeat(np.arange(len(starts)), ends - starts)
            letters = np.arange(len(word_of_letter)) + (starts - np.cumsum(ends - starts) + ends - starts)[word_of_letter]
            for name in sorted(set(names)):
                mine = names[text] == name
                found = np.bincount(triples[letters[mine[word_of_letter]]], minlength=TRIPLES)
                written = np.bincount(scripts[mine], minlength=len(SCRIPT_NAMES) + 1)
                counts = np.concatenate([found, written])
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                    names=["lang", "feature", "n"],
                )

    # At most one row per language and feature reaches the driver.
    counts = picked.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n"))
    table = counts.toArrow().to_pydict()
    lang_column, features, numbers = table.values()
    languages = sorted(set(lang_column))
    totals = np.zeros((TRIPLES + len(SCRIPT_NAMES) + 1, max(1, len(languages))))
    place = {name: i for i, name in enumerate(languages)}
    totals[features, [place[name] for name in lang_column]] = numbers
    triples, scripts = totals[:TRIPLES] + 0.1, totals[TRIPLES:]
    usual = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    usual[~usual.any(axis=1)] = True  # a script that no language uses rules out none
    return LanguageModel(
        languages,
        np.log(triples / triples.sum(axis=0)).astype(np.float32),
        np.where(usual, 0, -1e4).astype(np.float32),
    )


def best_languages(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through each text: ``scores``
    has a row per word, ``bounds`` the first word of each text and the end. All
    texts advance together, word by word."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    lengths, firsts = lengths[order], bounds[:-1][order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts with a word at each step
    came_from = np.zeros(scores.shape, dtype=np.uint8 if scores.shape[1] < 256 else np.uint16)
    path = np.zeros(len(scores), dtype=np.int64)
    if not longest:
        return path
    best = scores[firsts[: active[0]]].copy()
    ended = np.zeros(len(lengths), dtype=np.int64)
    stay = np.arange(scores.shape[1])
    for step in range(1, longest):
        n = active[step]
        ended[n : len(best)] = best[n:].argmax(axis=1)
        best = best[:n]
        top = best.argmax(axis=1)
        switched = (best[np.arange(n), top] - penalty)[:, None]
        rows = firsts[:n] + step
        came_from[rows] = np.where(best >= switched, stay, top[:, None])
        best = np.maximum(best, switched) + scores[rows]
    ended[: len(best)] = best.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        rows = firsts[:n] + step
        path[rows] = ended[:n]
        ended[:n] = came_from[rows, ended[:n]]
    return path


def _word_scores(model: LanguageModel, triples: np.ndarray, starts: np.ndarray, ends: np.ndarray, scripts: np.ndarray) -> np.ndarray:
    """Score of each word (row) in each language, worked out for some words at a time."""
    scores = model.scripts[scripts]
    for first in range(0, len(starts), WORDS_AT_ONCE):
        some = slice(first, first + WORDS_AT_ONCE)
        begin, end = starts[some], ends[some]
        # Every second sum is that of a word, the others are of what lies between two.
        edges = np.column_stack([begin, end]).ravel() - begin[0]
        letters = model.triples[triples[begin[0] : end[-1]]]
        scores[some] += np.add.reduceat(letters, edges[:-1], axis=0)[::2]
    return scores


def label_languages(
    docs: DataFrame,
    model: LanguageModel,
    carried: Sequence[str] = ("doc_id",),
    text: str = "text",
    penalty: float = 12.0,
    spans: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: the ``carried`` columns, ``found_language``,
    ``share`` (of its letters in spans of that language, 0 to 1) and, if wanted,
    ``spans``: the language spans with their first and end letter offsets in the
    lower-cased text.

    A text that is null or has no letter, and any text if the model knows no
    language, is ``und`` with share 0 and no spans. Ties go to the language first
    in the alphabet. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans_of(texts, text, path, starts, ends) -> list[list[dict]]:
        out: list[list] = [[] for _ in texts]
        turns = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(path, prepend=-1))
        begin = np.cumsum([0, *(len((t or "").lower()) + 1 for t in texts)])
        for first, last in zip(turns, np.append(turns[1:], len(text)) - 1, strict=True):
            at = text[first]
            name = model.languages[path[first]]
            out[at].append({"language": name, "start": starts[first] - begin[at], "end": ends[last] - begin[at]})
        return out

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in sliced(batches, "text", 2_000_000):
            texts = batch.column("text").to_pylist()
            triples, starts, ends, text, scripts = _letter_words(texts)
            found = np.full(len(texts), -1)
            share = np.zeros(len(texts))
            path = np.zeros(0, dtype=np.int64)
            if len(starts) and model.languages:
                scores = _word_scores(model, triples, starts, ends, scripts)
                path = best_languages(scores, np.searchsorted(text, np.arange(len(texts) + 1)), penalty)
                letters = np.zeros((len(texts), len(model.languages)))
                np.add.at(letters, (text, path), ends - starts)
                found = np.where(letters.any(axis=1), letters.argmax(axis=1), -1)
                share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
            names = [*model.languages, UNDETERMINED]
            columns = [*batch.columns[:-1], pa.array([names[i] for i in found], pa.string()), pa.array(share)]
            if spans:
                text = text[: len(path)]
                columns.append(pa.array(spans_of(texts, text, path, starts, ends) if len(path) else [[]] * len(texts), span_type))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    span_type = pa.list_(pa.struct([("language", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    found = "found_language string, share double" + ", spans array<struct<language:string,start:long,end:long>>" * spans
    renamed = [F.col(c).alias(f"c{i}") for i, c in enumerate(carried)]
    schema = StructType(docs.select(*renamed).schema.fields + StructType.fromDDL(found).fields)
    labelled = docs.select(*renamed, F.col(text).alias("text")).mapInArrow(label, schema)
    return labelled.toDF(*carried, *schema.names[len(carried) :])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))), "text", "lang")
    return label_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found_language").alias("lang_pred"), F.col("share").alias("score")
    )
