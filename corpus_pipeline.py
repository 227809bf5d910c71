"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and decides on all of
them. ``run`` writes every stage's result as Parquet and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import decode_ids, encode_texts, ranks_file
from strata.llm.language import UNDETERMINED, label_languages, train_languages
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates, row_key
from strata.llm.repeated_passages import remove_repeats
from strata.sources.tables import new_run_dir, read_table


def _whole(docs: DataFrame) -> Column:
    """Every column of a row in one, so that no name clashes with those of a stage."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with text in some language, which ``lang`` then names. Those
    without text or letters go. Learns from the rows that already have ``lang``; if
    there are none to learn from, ``lang`` stays as it is."""
    model = train_languages(docs, "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = label_languages(docs.select(_whole(docs), "text"), model, ["row"])
    found = labelled.where(F.col("found_language") != UNDETERMINED)
    return found.select(F.col("row").withField("lang", F.col("found_language")).alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of every group of near duplicates: that with the smallest id. Rows
    that repeat an id with another text are told apart, and so are rows without
    an id, which stay only if no row of their group has one."""
    keyed = docs.select(_whole(docs), "text", row_key(F.col("doc_id"), F.col("text")).alias("key"))
    kept = near_duplicates(keyed.select("key", "text"), "key").where("kept").select("key")
    # Rows that repeat both id and text share a key.
    return keyed.select("row", "key").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, their texts without passages of 35 or more words that occur
    elsewhere. A text that is all repeats becomes empty."""
    others = docs.drop("text")
    packed = docs.select("doc_id", "text", _whole(others))
    cleaned = remove_repeats(packed, carried=["row"])
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cleaned.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: never, once or more."""
    keyed = docs.select(_whole(docs), "source", "text", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("key"))
    # Equal rows share a key and are taken equally often.
    mixed = mix_sources(keyed.select("key", "source", "text"), doc_id="key")
    taken = mixed.where("copies > 0").select("key", "copies").dropDuplicates(["key"])
    repeated = keyed.select("row", "key").join(taken, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their token ids, and whether decoding gives the text back."""
    decoded = decode_ids(encode_texts(docs, ranks_file()), ranks_file())
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.expr("octet_length(token_ids) div 4").cast("long")
    return decoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids", intact.alias("intact"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated-passage removal", without_repeats),
    ("source mixing", mixed_sources),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``source_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
