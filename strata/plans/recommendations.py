"""Songs that a listener may like, learnt from the plays of all.

Alternating least squares turns listeners and songs into short vectors whose product is
high where a listener plays a song often. The songs with the highest products that the
listener has not played yet are the suggestions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.surrogate import with_dense_id
from strata.sources.tables import checkpointed

# Listeners and songs that one task compares at a time, and listeners whose scores it holds.
_BLOCK = 16_384
_SLICE = 256
# Songs in each group whose highest score is looked at first.
_GROUP = 32


def play_counts(fact: DataFrame) -> DataFrame:
    """``(user_id, song_id, plays)``; plays without a listener or song do not count."""
    known = fact.where("user_id IS NOT NULL AND song_id IS NOT NULL")
    return known.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))


def _best_unplayed(listeners: pd.DataFrame, songs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` songs with the highest products for each listener, without the played ones."""
    if listeners.empty or songs.empty:
        return pd.DataFrame({"user_id": [], "song": [], "score": []})
    songs = songs.sort_values("song", ignore_index=True)
    ids, song_vectors = songs["song"].to_numpy(), np.stack(songs["features"]).astype("float32").T
    exact = song_vectors.astype("float64")
    found = []
    for start in range(0, len(listeners), _SLICE):
        some = listeners.iloc[start : start + _SLICE]
        vectors = np.stack(some["features"]).astype("float32")
        scores = vectors @ song_vectors
        for row, played in enumerate(some["played"]):
            if played is not None:
                scores[row, np.searchsorted(ids, played)] = -np.inf
        # The highest scores of groups of songs give a bound that at least k songs reach.
        width, least = len(ids) // _GROUP, -np.inf
        if width >= k:
            highest = scores[:, : width * _GROUP].reshape(len(some), _GROUP, width).max(axis=1)
            least = np.partition(highest, -k, axis=1)[:, -k, None]
            least -= np.float32(1e-5) * (1 + np.abs(least))  # products are rounded
        row, column = np.divmod(np.flatnonzero((scores >= least) & (scores > -np.inf)), len(ids))
        # Summed in one order for every pair, so that equal vectors get equal scores.
        score = np.zeros(len(row), "float32")
        for ours, theirs in zip(vectors.T.astype("float64"), exact):
            score = (ours[row] * theirs[column] + score).astype("float32")
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({"user_id": some["user_id"].to_numpy()[row[kept]], "song": ids[column[kept]], "score": score[kept]}))
    return pd.concat(found)


def best_unplayed(listeners: DataFrame, songs: DataFrame, played: DataFrame, k: int, block: int = _BLOCK) -> DataFrame:
    """``(user_id, song, score, place)``: for every listener the ``k`` songs not in
    ``played(user_id, song)`` whose vectors have the highest products with theirs.

    Listeners and songs are cut into blocks, and every pair of blocks is a task of its own,
    so a task stays as large as it is however many listeners and songs there are."""
    across, down = (max(1, math.ceil(df.count() / block)) for df in (listeners, songs))
    keys, pairs = ["listener_block", "song_block"], across * down
    listener_block = F.pmod(F.hash("user_id"), F.lit(across)).alias("listener_block")
    song_block = F.pmod(F.col("song"), F.lit(down)).alias("song_block")
    known = played.groupBy("user_id", song_block).agg(F.collect_set("song").alias("played"))
    left = listeners.select("*", listener_block, F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("song_block"))
    left = left.join(known, ["user_id", "song_block"], "left")
    right = songs.select("*", song_block, F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("listener_block"))
    # Vectors are small for the work they cause, so Spark must not merge these parts by size.
    left, right = (df.repartition(pairs, *keys).groupBy(*keys) for df in (left, right))
    best = left.cogroup(right).applyInPandas(lambda a, b: _best_unplayed(a, b, k), "user_id int, song int, score double")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "song"))
    return best.withColumn("place", place).where(F.col("place") <= k)


def suggest_songs(counts: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """``(user_id, place, song_id, score)``: the ``k`` best songs for every listener among
    those not played yet, or fewer if fewer are left. Ties go to the smaller song id."""
    counts = checkpointed(counts)
    songs = checkpointed(with_dense_id(counts.select("song_id").distinct(), ["song_id"], "song"))
    played = checkpointed(counts.join(songs, "song_id").select("user_id", F.col("song").cast("int").alias("song"), "plays"))
    if songs.isEmpty():
        return counts.select("user_id", F.lit(0).alias("place"), "song_id", F.lit(0.0).alias("score"))
    als = ALS(
        userCol="user_id", itemCol="song", ratingCol="plays", implicitPrefs=True, rank=rank, alpha=10.0, regParam=0.1, seed=seed
    )
    model: ALSModel = als.fit(played)
    listener_vectors = model.userFactors.withColumnRenamed("id", "user_id")
    song_vectors = model.itemFactors.withColumnRenamed("id", "song")
    found = best_unplayed(listener_vectors, song_vectors, played, k)
    return found.join(songs, "song").select("user_id", "place", "song_id", "score")
