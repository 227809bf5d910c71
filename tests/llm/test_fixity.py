from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.fixity import archive_records, damaged_records, warc_record


@pytest.fixture(scope="module")
def pages(spark):
    # Made-up pages, some of them odd, one much longer than a range of the tree.
    rows = [(i, f"http://a.example/{i}", f"<p>{'x' * (i % 50) * 40}</p>") for i in range(400)]
    rows += [(500, None, None), (501, "", ""), (502, "u", "é" * 400_000), (503, "same", "same"), (503, "same", "same")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_records_lie_where_the_written_archive_has_them(pages):
    records = archive_records(pages, "page_id", "url", "html", archive_bytes=300_000).collect()
    bytes_of = {
        hashlib.sha256(r.record.encode()).hexdigest(): r.record.encode()
        for r in pages.select(warc_record(F.col("url"), F.col("html")).alias("record")).collect()
    }
    assert len(records) == 405
    for archive in {r.archive for r in records}:
        own = sorted((r for r in records if r.archive == archive), key=lambda r: r.offset)
        written = b"".join(bytes_of[r.digest] for r in own)
        for r in own:
            record = written[r.offset : r.offset + r.length]
            assert hashlib.sha256(record).hexdigest() == r.digest
            head, body = record.split(b"\r\n\r\n", 1)
            assert int(head.rsplit(b" ", 1)[1]) == len(body) - 4


def test_audit_names_exactly_the_damaged_records(pages):
    good = archive_records(pages, "page_id", "url", "html", archive_bytes=300_000)
    rows = sorted(good.collect())
    changed, missing, extra = rows[3], rows[50], rows[200]

    def at(r):
        return (F.col("archive") == r.archive) & (F.col("offset") == r.offset)

    replica = good.where(~at(missing)).withColumn("digest", F.when(at(changed), F.sha2(F.lit("rot"), 256)).otherwise(F.col("digest")))
    found = damaged_records(good.where(~at(extra)), replica).collect()
    assert {(r.archive, r.offset, r.status) for r in found} == {
        (changed.archive, changed.offset, "changed"),
        (missing.archive, missing.offset, "missing"),
        (extra.archive, extra.offset, "extra"),
    }
    assert damaged_records(good, good).count() == 0
    assert damaged_records(good.where("offset < 0"), good.where("offset < 0")).count() == 0
