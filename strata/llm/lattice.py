"""Near-duplicate vectors by hashing to points of the E8 lattice.

Each of several tables projects the unit vectors to eight random dimensions and
takes the nearest point of the E8 lattice as the vector's cell. E8 packs eight
dimensions as densely as possible, so its cells are close to balls and near vectors
rarely part. A vector also probes the neighbouring cells that it lies closest to.
Vectors that meet in a cell are compared by cosine in double precision.

Equal vectors are represented by one of them and counted, never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import components_of_pairs
from strata.sources.tables import checkpointed, read_table


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The closest E8 lattice point to each row, times two (so integers).

    E8 holds the points with an even sum whose coordinates are all whole or all
    halves."""
    best, least = None, None
    for shift in (0.0, 0.5):
        moved = points - shift
        whole = np.rint(moved)
        error = moved - whole
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        worst = np.abs(error[odd]).argmax(axis=1)
        # The cheapest way to an even sum rounds one coordinate the other way.
        whole[odd, worst] += np.where(error[odd, worst] < 0, -1, 1)
        found = whole + shift
        distance = ((points - found) ** 2).sum(axis=1)
        if best is None:
            best, least = found, distance
        else:
            best = np.where((distance < least)[:, None], found, best)
    return np.rint(2 * best).astype(np.int64)


@cache
def neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of E8, times two: steps to the touching cells."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-2, 2), repeat=2):
            step = [0] * 8
            step[i], step[j] = a, b
            steps.append(step)
    steps += [s for s in product((-1, 1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(steps, dtype=np.int64)


def cells(vectors: np.ndarray, table: int, width: float, probes: int) -> np.ndarray:
    """Keys of each vector's own cell and of its ``probes`` nearest neighbours."""
    random = np.random.default_rng([table, vectors.shape[1]])
    projected = vectors @ random.normal(size=(vectors.shape[1], 8)) / width
    own = nearest_e8(projected)
    nearest = np.argsort(-(projected - own / 2) @ neighbour_steps().T, axis=1, kind="stable")[:, :probes]
    points = np.concatenate([own[:, None], own[:, None] + neighbour_steps()[nearest]], axis=1)
    weights = random.integers(1 << 62, 1 << 63, 8, dtype=np.int64) | 1
    return (points * weights).sum(axis=2) + table


def near_vectors(
    rows: DataFrame,
    key: str,
    vector: str,
    group: str,
    threshold: float = 0.98,
    tables: int = 4,
    probes: int = 4,
    width: float = 0.8,
) -> DataFrame:
    """One row per row of ``rows``: its key, ``n_links`` (other vectors of the same
    ``group`` with a cosine of ``threshold`` or more) and ``component_id``, the
    smallest key reached by links, itself included.

    A vector that is null, all zeros or has a null or non-finite component links
    with nothing; neither does one whose group is null. Vectors of different
    lengths never link. Keys are unique. Defaults suit a threshold of 0.98; they
    find over 99 of 100 links.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(group).alias("label"), F.col(vector).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    one = checkpointed(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("id").alias("n")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
                vectors = flat.reshape(-1, length)
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                for table in range(tables):
                    keys = cells(vectors, table, width, probes)
                    places = np.tile(np.arange(probes + 1), len(part))
                    taken = part.select(["id", "label"]).take(pa.array(np.repeat(np.arange(len(part)), probes + 1)))
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array(keys.ravel()), pa.array(places == 0)], names=["id", "label", "cell", "own"]
                    )

    types = {c: t.dataType.simpleString() for c, t in zip(rows.columns, rows.schema, strict=True)}
    found = checkpointed(one.mapInArrow(hashed, f"id {types['id']}, label {types['label']}, cell long, own boolean"))
    index, probe = found.where("own").alias("x"), found.alias("y")
    met = index.join(probe, ["label", "cell"]).where("x.id != y.id")
    pairs = met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)

    sized = one.select("id", "n", "vector", F.sqrt(dot(F.col("vector"), F.col("vector"))).alias("norm"))
    a = sized.select(*[F.col(c).alias(f"{c}_a") for c in sized.columns])
    b = sized.select(*[F.col(c).alias(f"{c}_b") for c in sized.columns])
    cosine = dot(F.col("vector_a"), F.col("vector_b")) / (F.col("norm_a") * F.col("norm_b"))
    compared = pairs.join(a, F.col("a") == F.col("id_a")).join(b, F.col("b") == F.col("id_b"))
    links = checkpointed(compared.where(cosine >= threshold).select("a", "b", "n_a", "n_b"))

    both = links.select(F.col("a").alias("id"), F.col("n_b").alias("n")).unionByName(
        links.select(F.col("b").alias("id"), F.col("n_a").alias("n"))
    )
    others = both.groupBy("id").agg(F.sum("n").alias("others"))
    components = components_of_pairs(links, "a", "b").withColumnRenamed("node", "id")
    classes = checkpointed(
        one.join(others, "id", "left")
        .join(components, "id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def near_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label, their
    component and whether it is the one that stays."""
    found = near_vectors(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
