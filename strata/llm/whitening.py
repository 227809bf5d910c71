"""Whitening of embeddings by their principal components, from exact sums.

Vectors are rounded down to steps of a grid, so they are whole numbers. A task packs
its vectors by bit: bit b of dimension i, over all rows, is a row of 64-bit words. The
sum of products of two dimensions is then the weighted number of common ones of their
bit rows, exact however many vectors there are. Spark adds up these sums; the
covariance is centred in whole numbers before it becomes floating-point, so a common
offset of all vectors costs no precision.

What reaches the driver is one number per pair of dimensions, whatever the number of
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.tables import read_table

STEPS = 64  # of the grid, per unit
OFFSET = 1_000_000
FURTHEST = 1 << 40  # in steps; entries beyond it count as not finite
ROWS_AT_ONCE = 1 << 14


@dataclass
class Whitening:
    """Principal components (columns) of ``n`` vectors with the given sums per
    dimension. ``explained`` is each component's share of the total variance;
    ``identity_error`` the largest difference of an entry of the whitened vectors'
    covariance from the identity matrix."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_vector(vector: Column) -> Column:
    """The vector in whole steps; null if it is null, or has a null or non-finite entry."""
    steps = F.transform(vector, lambda c: c.cast("double") * STEPS)
    usable = F.forall(steps, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < FURTHEST))
    return F.when(usable, F.transform(steps, lambda c: F.floor(c) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.int64)


def summed_products(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the dimensions of integer ``vectors`` (a row
    each), as Python integers."""
    rows, dimensions = vectors.shape
    least = vectors.min(axis=0)
    shifted = vectors - least
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((bits, dimensions, -(-rows // 64) * 8), dtype=np.uint8)
    for b in range(bits):
        packed = np.packbits((shifted >> b & 1).astype(bool), axis=0)
        planes[b, :, : len(packed)] = packed.T
    planes = planes.view(np.uint64)
    # Sums stay below 2**63 for the usual few bits; else Python's integers take over.
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    sums = np.zeros(dimensions, dtype=kind)
    products = np.zeros((dimensions, dimensions), dtype=kind)
    for b in range(bits):
        sums += np.bitwise_count(planes[b]).sum(axis=1, dtype=np.int64).astype(kind) << b
        for i in range(dimensions):
            for c in range(b, bits):
                common = np.bitwise_count(planes[b, i] & planes[c]).sum(axis=1, dtype=np.int64).astype(kind) << (b + c)
                products[i] += common
                if c > b:
                    products[:, i] += common
    sums, products, least = sums.astype(object), products.astype(object), least.astype(object)
    crossed = np.multiply.outer(least, sums)
    return sums + rows * least, products + crossed + crossed.T + rows * np.multiply.outer(least, least)


def fit_whitening(vectors: DataFrame, grid: str, components: int = 16) -> Whitening | None:
    """The up to ``components`` strongest components of the distinct ``grid`` vectors,
    all of one length; null ones do not count. Directions without variance are left
    out. None if there is no vector."""
    distinct = vectors.where(F.col(grid).isNotNull()).select(F.col(grid).alias("x")).distinct()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = _matrix(batch.column("x").slice(start, ROWS_AT_ONCE))
                more, crossed = summed_products(part)
                n, sums, products = n + len(part), sums + more, products + crossed
        if n:
            # Row -1 holds the sums and, in its last place, the number of vectors.
            first, second = np.triu_indices(len(sums))
            places = [np.append(first, np.full(len(sums) + 1, -1)), np.append(second, np.arange(len(sums) + 1))]
            totals = pa.array([*products[first, second], *sums, n], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), totals], names=["i", "j", "total"])

    parts = distinct.mapInArrow(add, "i long, j long, total decimal(38,0)")
    rows = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow().to_pylist()
    if not rows:
        return None
    total = {(r["i"], r["j"]): int(r["total"]) for r in rows}
    size = max(j for _, j in total)
    n, sums = total[-1, size], [total[-1, i] for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / n**2
    variances, directions = np.linalg.eigh(covariance)
    strongest = np.argsort(-variances, kind="stable")[:components]
    kept = strongest[variances[strongest] > size * np.finfo(float).eps * max(variances.max(initial=0), 0)]
    variances, directions = variances[kept], directions[:, kept]
    directions = directions * np.where(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))] < 0, -1, 1)
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0)
    return Whitening(n, sums, directions, variances, variances / np.trace(covariance), float(error))


def _deviations(vectors: np.ndarray, model: Whitening) -> list[int | None]:
    """Each vector's sum of squared (n * x - sum), exact; None where it exceeds 64 bits."""
    sums = np.array(model.sums, dtype=object)
    furthest = int(np.abs(model.n * np.array([vectors.min(axis=0), vectors.max(axis=0)]).astype(object) - sums).max())
    if furthest**2 * len(sums) < 1 << 63:
        return ((model.n * vectors - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((model.n * vectors.astype(object) - sums) ** 2).sum(axis=1)
    return [d if d < 1 << 63 else None for d in exact]


def whiten(rows: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """One row per usable row of ``rows`` and component: its key, ``component`` (from 1,
    strongest first), ``n`` (distinct vectors that the components come from),
    ``deviation`` (squared distance from the mean, in grid steps times ``n``; null if
    it exceeds 64 bits), ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null, or have a null or non-finite entry, are dropped, as are those
    of another length than most (of the longer, in a tie). Repeated rows stay, but equal
    vectors count once for the components. Without two different vectors there is no
    component, so no row.
    """
    usable = rows.select(F.col(key).alias("key"), grid_vector(F.col(vector)).alias("x")).where("x IS NOT NULL")
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("x") == (lengths.length if lengths else 0))
    model = fit_whitening(usable, "x", components) if lengths and lengths.length else None
    types = StructType(rows.select(key).schema.fields)
    schema = types.add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.variances)
        whole = [s // model.n for s in model.sums]
        rest = np.array([s % model.n / model.n for s in model.sums])
        for batch in batches:
            if not len(batch) or not count:
                continue
            vectors = _matrix(batch.column("x"))
            centred = (vectors - np.array(whole, dtype=np.int64)) - rest
            whitened = centred @ model.components / np.sqrt(model.variances)
            each = pa.array(np.repeat(np.arange(len(batch)), count))
            numbers = np.tile(np.arange(count), len(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(each),
                    pa.array(numbers + 1, pa.int32()),
                    pa.array(np.full(len(each), model.n)),
                    pa.array(_deviations(vectors, model), pa.int64()).take(each),
                    pa.array(whitened.ravel()),
                    pa.array(model.explained[numbers]),
                    pa.array(np.full(len(each), model.identity_error)),
                ],
                names=schema.names,
            )

    return usable.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest whitened components."""
    return whiten(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding")
