"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A source whose target exceeds its size
gives each document as many certain copies as fit whole. What is left of the
target is filled by a sample without replacement, of fixed size in words and
with unequal inclusion probabilities: each document's random odds, divided by
the odds of its inclusion probability, rank the source's documents, and the
lowest are taken until the words are reached. Longer documents are likelier to
be taken (by the square root of their length), as they carry more context.

The ranking never sorts a source in one task: documents fall into narrow bands
of the ranking value, bands are summed, and only the rows of a band are put in
order together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import checkpointed, read_table

WORD = r"[^\x20\x09-\x0D]+"
BANDS_PER_E_FOLD = 256


def word_count(text: Column) -> Column:
    """Runs of bytes other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per ``source`` of ``sized(source, size)``: ``source_size`` and the
    ``target`` that shares all words by weight. Sources take ``weights`` in turn,
    in code point order with null last. A target stops at ``most`` times the
    source's size, and the excess is shared again by weight.

    The windows see one row per source.
    """
    cycle = F.lit([float(w) for w in weights])
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.pow("size", F.lit(1.5))).alias("stretched")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(cycle, place))
    # Sources reach their ceiling in the order of ceiling per weight. Each is at
    # its ceiling if the words still unshared there would lift it that far.
    sources = sources.withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ceiling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    unshared = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    sources = sources.withColumn("level", unshared / F.sum("weight").over(after))
    open_level = F.when(F.col("level") * F.col("weight") < F.col("ceiling"), F.col("level"))
    # The first source below its ceiling sets the level of all that follow.
    sources = sources.withColumn("place", F.row_number().over(by_ceiling)).withColumn("open_level", open_level)
    first_open = F.min(F.when(F.col("open_level").isNotNull(), F.struct("place", "open_level"))).over(everything)
    shared = F.least("ceiling", first_open["open_level"] * F.col("weight"))
    return sources.select(
        "source", "source_size", "stretched", F.coalesce(shared, F.col("ceiling")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3,
    seed: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for every row of ``docs``:
    how often the mix takes the document. Sizes count words.

    Null is a source of its own. A document without words gets the certain
    copies only. The same rows give the same mix whatever their order or
    partitioning; rows that repeat an id are chosen alike. An empty table gives
    an empty result.
    """
    sized = checkpointed(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    )
    targets = checkpointed(source_targets(sized, weights, most)).alias("t")
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    known = F.col("d.source").eqNullSafe(F.col("t.source"))
    planned = sized.alias("d").join(targets, known).select("d.*", "source_size", "stretched", "target")
    planned = planned.withColumn("whole", F.floor(ratio + 1e-9)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )
    # Inclusion probabilities that add up, in words, to the rest of the target.
    chance = F.least(F.greatest(F.col("rest") * F.sqrt("size") / F.col("stretched"), F.lit(1e-9)), F.lit(1 - 1e-9))
    draw = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    rank = F.ln(draw / (1 - draw)) - F.ln(chance / (1 - chance))
    ranked = (
        planned.withColumn("rank", F.when(F.col("size") > 0, rank))
        .withColumn("band", F.floor(F.col("rank") * BANDS_PER_E_FOLD))
    )
    bands = ranked.where("band IS NOT NULL").groupBy("source", "band").agg(F.sum("size").alias("in_band"))
    earlier = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("source", "band", F.coalesce(F.sum("in_band").over(earlier), F.lit(0)).alias("earlier"))
    in_order = Window.partitionBy("source", "band").orderBy("rank", "doc_id")
    placed = ranked.withColumn("upto", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).alias("r")
    bands = bands.alias("b")
    placed = placed.join(
        bands, F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.band") == F.col("b.band")), "left"
    ).select("r.*", (F.col("upto") + F.col("earlier")).alias("total"))
    placed = checkpointed(placed.withColumn("taken", F.coalesce(F.col("total") <= F.col("rest"), F.lit(False))))
    # One more document, of the size nearest to the gap left, brings the total close.
    gaps = placed.groupBy("source").agg(
        (F.max("rest") - F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))), F.lit(0))).alias("gap")
    )
    gaps = gaps.alias("g")
    off = F.abs(F.col("gap") - F.col("size"))
    fillers = (
        placed.alias("p")
        .where("NOT taken AND size > 0")
        .join(gaps, F.col("p.source").eqNullSafe(F.col("g.source")))
        .where(off < F.col("gap"))
        .groupBy("p.source")
        .agg(F.min(F.struct(off, F.col("rank"), F.col("doc_id").alias("filler")))["filler"].alias("filler"))
        .alias("f")
    )
    mixed = placed.alias("p").join(
        fillers, F.col("p.source").eqNullSafe(F.col("f.source")) & (F.col("p.doc_id") == F.col("filler")), "left"
    )
    extra = (F.col("taken") | F.col("filler").isNotNull()).cast("long")
    return mixed.select(
        F.col("p.doc_id").alias(doc_id), "size", "source_size", "target", (F.col("whole") + extra).alias("copies")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the words that a mix of their sources takes of each."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
