"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

LONG_WORDS = 30_000


def prose(seed: int, words: int) -> str:
    """Invented words with line breaks."""
    rng = random.Random(seed)
    parts = ["er", "tion", "an", "the", "lo", "mi", "ra", "ku", "be", "sho"]
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) + ("\n" if rng.random() < 0.05 else "") for _ in range(words)
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column but the id, empty, blank and very long texts, repeated
    texts, and columns whose names operators also use."""
    rows = [(i, prose(i, 40 + 7 * i), "en", f"s{i % 3}", 1, "x") for i in range(20)]
    rows += [
        (100, None, None, None, None, None),
        (101, "", "en", "s0", 0, None),
        (102, " \n\t ", "en", "s1", 4, "y"),
        (103, prose(3, 61), "en", None, 5, "copy"),
        (104, prose(3, 61), None, "s2", 5, "copy"),
        (105, prose(9, LONG_WORDS), "en", "s2", 7, "long"),
        (106, "中文 слово \U0001f600 word " * 30, "zh", "s9", 8, "mixed"),
        (107, "word " * 500, "en", "s0", 9, "one word"),
    ]
    schema = "doc_id long, text string, lang string, source string, size long, id string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def docs_without_ids(spark, odd_docs):
    """The odd rows and three without an id: a copy of a text with ids, a text of its
    own and one without text."""
    rows = [(None, text, "en", "s0", 9, "no id") for text in (prose(3, 61), prose(700, 90), None)]
    return odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema))
