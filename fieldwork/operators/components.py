"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node it knows of: the large star
links a node's greater neighbours to its smallest one, the small star links
the smaller ones. Chains halve, so the rounds grow with the logarithm of the
longest chain. Every step is an aggregate and a join over written tables, so
a node with very many links is combined before the shuffle and its join rows
can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import run_folder, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one type, the ends of each link; repeated
    links, links of a node to itself and links with a NULL end are harmless
    (the latter two link nothing). Returns ``node`` and ``component``, the
    smallest node that can be reached, for every node with a link to another.
    """
    folder = run_folder(links.sparkSession, "components")
    left, right = links.columns
    a, b = F.col(left), F.col(right)
    edges = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(),
        f"{folder}/links",
    )
    before = None
    step = 0
    while (now := _fingerprint(edges)) != before:
        before = now
        step += 1
        edges = _large_star(edges, f"{folder}/large-{step}")
        edges = _small_star(edges, f"{folder}/small-{step}")
    return edges.select("node", F.col("near").alias("component")).unionByName(
        edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """A value that changes when the links do."""
    return tuple(edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, near) as decimal(38, 0)))")).first())


def _nearest(edges: DataFrame, path: str) -> DataFrame:
    """Each node's smallest neighbour, written so that the join on it can split hot nodes."""
    return stored(edges.groupBy("node").agg(F.min("near").alias("least")), path)


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    nearest = _nearest(both, f"{path}-least")
    upward = both.where(F.col("near") > F.col("node")).join(nearest, "node")
    linked = upward.select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
    return stored(linked.distinct(), path)


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    nearest = _nearest(edges, f"{path}-least")
    rest = edges.join(nearest, "node").where(F.col("near") != F.col("least"))
    linked = rest.select(F.col("near").alias("node"), F.col("least").alias("near"))
    return stored(linked.unionByName(nearest.withColumnRenamed("least", "near")).distinct(), path)
