"""Exact search for the largest inner products with two cover trees.

The vectors are dealt to blocks and so are the queries; each pair of blocks is
one task's work, whatever the numbers. There both sides get a cover tree: a
node's points lie within its radius of its centre, and its children's centres
lie at least half as far apart as its own. Pairs of nodes are visited best
first. No inner product between two nodes exceeds that of their centres by
more than their radii allow, so a pair goes as soon as that bound is below the
worst ``k``-th score of the node's queries.
"""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.vectors import FOUND, Best, matrix, ranked, usable
from fieldwork.session import ship_package

SCALE = 1024
BLOCK = 8192
QUERY_BLOCK = 1024
#: Points that a node may have without being divided.
LEAF = 64
#: Children of a node, at most. Points too far apart for so many balls of half its radius go to the nearest centre.
SPREAD = 32


@dataclass
class Node:
    points: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> Node:
    """The tree over all rows of ``vectors``."""

    def node(points: np.ndarray, centre: int) -> Node:
        own = vectors[centre]
        far = np.sqrt(((vectors[points] - own) ** 2).sum(axis=1))
        made = Node(points, own, float(far.max()), float(np.linalg.norm(own)))
        if len(points) > LEAF and made.radius:
            made.children = divided(points, centre, made.radius / 2)
        return made

    def divided(points: np.ndarray, centre: int, reach: float) -> list[Node]:
        most = min(SPREAD, -(-len(points) // LEAF) + 1)
        centres, near = [], np.full(len(points), np.inf)
        own = np.zeros(len(points), np.int64)
        while len(centres) < most:
            far = ((vectors[points] - vectors[centre]) ** 2).sum(axis=1)
            own[far < near] = len(centres)
            near = np.minimum(near, far)
            centres.append(centre)
            at = int(near.argmax())
            if near[at] <= reach**2:
                break
            centre = int(points[at])
        return [node(points[own == i], centre) for i, centre in enumerate(centres)]

    return node(np.arange(len(vectors)), 0)


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Best:
    """Each query's ``k`` largest inner products with other vectors, all of whole numbers."""
    best = Best(query_ids, k, np.int64)
    # Doubles hold whole numbers up to 2^53 exactly, and multiply faster.
    large = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= 2**53
    left, right = (x.astype(np.int64) if large else x for x in (queries, vectors))
    number = itertools.count()
    slack = 1e-9 * max(1.0, np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1])

    def bound(a: Node, b: Node) -> float:
        return float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius + slack

    def entry(a: Node, b: Node) -> tuple:
        return -bound(a, b), next(number), a, b

    open_pairs = [entry(cover_tree(queries), cover_tree(vectors))]
    while open_pairs:
        most, _, a, b = heapq.heappop(open_pairs)
        if -most < best.scores[a.points, -1].min():
            continue
        if not a.children and not b.children:
            best.add(a.points, ids[b.points], (left[a.points] @ right[b.points].T).astype(np.int64))
        elif not b.children or a.children and a.radius > b.radius:
            for child in a.children:
                heapq.heappush(open_pairs, entry(child, b))
        else:
            for child in b.children:
                heapq.heappush(open_pairs, entry(a, child))
    return best


def top_products(embeddings: DataFrame, queries: Column, k: int, scale: int = SCALE) -> DataFrame:
    """The ``k`` other vectors with the largest inner products for every query, exactly.

    Components count as whole numbers, ``floor(scale * x)``. ``queries`` is a
    condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, which must fit 63 bits; equal scores go by the smaller ``vec_id``, and a query has
    fewer rows only if there are fewer other vectors. See ``vectors.usable``
    for the rows that take no part; shorter vectors count as if they ended in
    zeros.
    """
    rows = usable(embeddings)
    size, wanted = rows.agg(F.count("*"), F.count_if(queries)).first()
    blocks, query_blocks = -(-size // BLOCK) or 1, -(-wanted // QUERY_BLOCK) or 1

    def dealt(own: str, parts: int, other: str, others: int) -> list[Column]:
        """A block of one's own, and every block of the other side."""
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return [F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own), each]

    data = rows.select("vec_id", "embedding", *dealt("block", blocks, "part", query_blocks))
    asked = rows.where(queries).select("vec_id", "embedding", *dealt("part", query_blocks, "block", blocks))

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return Best(np.zeros(0, np.int64), k, np.int64).table()
        width = max(int(pa.compute.max(pa.compute.list_value_length(t["embedding"])).as_py()) for t in (left, right))
        whole = [np.floor(matrix(t["embedding"], width) * scale) for t in (left, right)]
        found = search(left["vec_id"].to_numpy(), whole[0], right["vec_id"].to_numpy(), whole[1], k)
        return found.table()

    ship_package(embeddings.sparkSession)
    met = asked.groupBy("block", "part").cogroup(data.groupBy("block", "part")).applyInArrow(pair, FOUND.replace("double", "bigint"))
    return ranked(met, k)
