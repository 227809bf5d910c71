"""Connected components of large graphs, as Spark joins.

Links are rewritten until every component is a star around its smallest node.
Two steps alternate: each node's larger neighbours are linked to the smallest
neighbour, then its smaller ones. Path lengths shrink by a factor each time, so
even a long chain takes few rounds. No pair beyond the links that exist is ever
emitted, and every round is written to the checkpoint folder, so a lost executor
does not undo earlier ones. Tasks are as many as the links need: a round over a few
thousand links would otherwise mostly start tasks without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import checkpointed


LINKS_PER_TASK = 250_000


def _with_smallest(links: DataFrame, tasks: int) -> DataFrame:
    """``links(u, v)`` with ``m``, the smallest ``v`` of each ``u``, in at most ``tasks``
    partitions.

    The second join key makes Spark shuffle both sides for this join, so that
    adaptive execution can split a node with a large share of the links."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks).withColumn("k", F.hash("u"))
    return links.withColumn("k", F.hash("u")).join(smallest, ["u", "k"]).select("u", "v", "m").coalesce(tasks)


def components_of_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every value in columns ``a`` and ``b`` of
    ``pairs``, whose rows link two nodes; ``component`` is the smallest node that
    can be reached. Rows with a null are ignored; a node linked only to itself is
    a component of its own."""
    pairs = pairs.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = checkpointed(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    alone = links.where("u = v").select("u", "v")
    count, state = links.count(), None
    links = links.where("u > v")
    while True:
        tasks = 1 + count // LINKS_PER_TASK
        links = links.coalesce(tasks)
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both, tasks).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        down = _with_smallest(larger.distinct().coalesce(tasks), tasks)
        smaller = down.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(smaller.unionByName(down.select("u", F.col("m").alias("v"))).distinct().coalesce(tasks))
        row = F.xxhash64("u", "v").cast("decimal(38,0)")
        reached = links.agg(F.count("u"), F.sum(row)).first()
        if reached == state:
            break
        count, state = reached[0], reached
    roots = links.select(F.col("v").alias("u"), "v").unionByName(alone)
    # A node linked to itself may also have other links, which then decide.
    return links.unionByName(roots).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; nodes are linked when
    they share a ``link`` value, and ``component`` is the smallest node value of
    the connected set (in the column's sort order). Each node is linked only to
    the smallest node of the same link value, never to all others."""
    e = edges.select(F.col(node).alias("v"), F.col(link).alias("u")).where("u IS NOT NULL AND v IS NOT NULL")
    e = e.distinct()
    smallest = e.groupBy("u").agg(F.min("v").alias("m")).withColumn("k", F.hash("u"))
    pairs = e.withColumn("k", F.hash("u")).join(smallest, ["u", "k"]).select("v", "m")
    return components_of_pairs(pairs, "v", "m").withColumnRenamed("node", node)
