from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from strata.llm.licences import UNKNOWN, _terms, find_licences, licence_notices, train_licences
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def model(spark):
    rows = [(line,) for i in range(40) for line in prose(i, 300).split("\n")]
    return train_licences(spark.createDataFrame(rows, "line string"), "line")


def test_new_wordings_and_ordinary_text(spark, model):
    # Made-up paragraphs around usual notices.
    rows = [
        (0, "This library is licensed under the Apache License, Version 2.0 (the License).", "apache-2.0"),
        (1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and data", "mit"),
        (2, "It is free: you can redistribute it and/or modify it under the terms of the GNU General Public License.", "gpl"),
        (3, "text licensed under CC BY-NC 4.0.", "cc-by-nc"),
        (4, "text licensed under CC BY-SA 4.0!", "cc-by-sa"),
        (5, "We drove to Apache Junction and got a fishing license there.", None),
        (6, "The general public was invited to the version shown in May.", None),
        (7, "All rights reserved.", None),
        (8, prose(99, 4000), None),
        (9, "", None),
        (10, None, None),
    ]
    df = spark.createDataFrame(rows, "family int, line string, probability string")
    found = find_licences(df.toDF("id", "line", "expected"), "line", model).collect()
    assert {r.id: r.family for r in found} == {r[0]: r[2] for r in rows if r[2]}
    assert find_licences(df.where("family < 0").toDF("id", "line", "x"), "line", model).count() == 0


def test_rare_ordinary_paragraphs_are_learnt_too(spark):
    # Made-up sentences about other licences, few among many lines.
    rare = [(f"The boat was licensed under the {name} ferry rules of the harbour",) for name in ("old", "new", "town", "river", "lake")]
    lines = spark.range(200_000).select(F.concat(F.lit("line "), "id").alias("line")).unionByName(spark.createDataFrame(rare, "line string"))
    model = train_licences(lines, "line")
    scored = model.scorer.transform(spark.createDataFrame(rare, "line string").withColumn("terms", _terms(F.col("line"))))
    assert {model.families[int(r.prediction)] for r in scored.select("prediction").collect()} == {UNKNOWN}


def test_wrapped_notices_are_found_once_at_their_first_line(spark, tmp_path):
    # Made-up documents around the usual header of a program's files.
    header = [
        "This program is free software: you can redistribute it and/or modify",
        "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or",
    ]
    narrow = ["you can redistribute it", "and/or modify it under the terms", "of the GNU General Public License"]
    narrowest = ["Licensed", "under the", "Apache", "License,", "Version", "2.0"]
    texts = [["first line", *header, "last line"], [*narrow, "", "Licensed under CC BY 4.0"], [prose(80, 50), *narrowest], *(prose(i, 300).split("\n") for i in range(3, 43))]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(r)[:4] for r in licence_notices(spark, str(tmp_path)).collect())
    assert found == [
        (0, 1, "\n".join(header[:2]), "gpl"),
        (1, 0, "\n".join(narrow), "gpl"),
        (1, 4, "Licensed under CC BY 4.0", "cc-by"),
        (2, len(prose(80, 50).split("\n")), "\n".join(narrowest), "apache-2.0"),
    ]


def test_query_finds_every_notice(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    lines = {(d.doc_id, i): line for d in docs for i, line in enumerate((d.text or "").split("\n"))}
    expected = {k for k, line in lines.items() if re.search(r"\blicensed? |\bLicense\b", line, re.I)}
    found = {(r.doc_id, r.paragraph): r for r in licence_notices(spark, sf001).collect()}
    assert set(found) == expected
    assert all(r.notice == lines[k] for k, r in found.items())
