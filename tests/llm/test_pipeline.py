from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import STAGES, known_language, mixed_sources, one_of_each_group, without_repeats
from strata.llm.byte_bpe import decode_ids, ranks_file
from tests.llm.conftest import prose

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for table, name in ((docs, "odd"), (docs.where("doc_id < 0"), "empty")):
        for i, (_, stage) in enumerate(STAGES):
            path = str(tmp_path / f"{name}{i}")
            columns = table.columns
            stage(spark, table, odd).write.parquet(path)
            table = spark.read.parquet(path)
            if i + 1 < len(STAGES):
                assert table.columns == columns
        assert (table.count() > 0) == (name == "odd")


def test_whole_run(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert out.count() > 500 and out.where("NOT intact").count() == 0
    row = decode_ids(out.limit(1), ranks_file()).first()
    assert len(row.token_ids) == 4 * row.n_tokens and row.decoded.decode()


def test_repeated_rows_keep_one_whole_text(spark, tmp_path):
    rows = [(i, prose(i, 80), "en", "s", 1) for i in range(12)]
    rows += [*rows[:6], (3, prose(50, 80), "en", "s", 1)]  # an id that stands with two texts
    rows += [(None, prose(i, 80), "en", "s", 1) for i in (2, 60, 60, 61)]
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(3)
    one_of_each_group(spark, docs, "").write.parquet(str(tmp_path / "one"))
    one = spark.read.parquet(str(tmp_path / "one"))
    left = without_repeats(spark, one, "").collect()
    expected = {r[:2] for r in rows} - {(None, prose(2, 80))}
    assert len(left) == len(expected) and {(r.doc_id, r.text) for r in left} == expected
    # A single source is taken whole, so each row once.
    assert sorted(r.text for r in mixed_sources(spark, one, "").collect()) == sorted({r[1] for r in rows})


def test_documents_stay_when_no_row_names_a_language(spark):
    rows = [(1, prose(1, 30), None, "s", 1), (2, "слово", None, "s", 1), (3, "12 + 3", None, "s", 1), (4, None, None, "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    assert sorted(map(tuple, known_language(spark, docs, "").collect())) == rows[:2]


def test_columns_with_names_that_stages_also_use_stay_as_they_are(spark, tmp_path):
    names = ["key", "language", "found_language", "share", "kept", "n_words", "copies", "row", "id"]
    rows = [(i, prose(i, 80), "en", f"s{i % 2}", 1, *[f"{n} {i}" for n in names]) for i in range(12)]
    table = spark.createDataFrame(rows, DOCUMENT + "".join(f", {n} string" for n in names))
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, table, "").write.parquet(str(tmp_path / f"{i}"))
        columns, table = table.columns, spark.read.parquet(str(tmp_path / f"{i}"))
        assert table.columns == columns
    left = table.collect()
    assert left and all(r[n] == f"{n} {r.doc_id}" for r in left for n in names)
