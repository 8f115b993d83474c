"""Approximate nearest neighbours by an inverted multi-index.

The two halves of the vectors are quantised on their own, to ``CENTROIDS``
centroids each, so a vector lies in one of their pairs' cells. A query visits
the cells in the order of its summed products with their two centroids, which
a heap yields without sorting all pairs, until the cells seen hold the wanted
share of all vectors. The vectors in them are ranked by their exact products.

The share is measured: the part that finds ``RECALL`` of the true neighbours of
some vectors in the sample that the centroids are fitted on. It is small where
vectors lie in clusters, and about half where they don't.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.vectors import FOUND, Best, matrix, ranked, usable
from fieldwork.session import run_folder, ship_package, stored

CENTROIDS = 64
#: Vectors that the centroids are fitted on, at most: those with the smallest hashes.
SAMPLE = 20_000
#: Part of the true neighbours that the visited cells must hold in the sample, asked for so many of its vectors.
RECALL = 0.95
TRIED = 200
BLOCK = 8192
QUERY_BLOCK = 1024
_STEPS = 20


def centroids(rows: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Lloyd's algorithm from random rows; fewer centroids if there are fewer different rows."""
    rows = np.unique(rows, axis=0) if len(rows) else np.zeros((1, rows.shape[1]))
    found = rows[np.random.default_rng(seed).permutation(len(rows))[:count]]
    for _ in range(_STEPS):
        own = nearest(rows, found)
        size = np.bincount(own, minlength=len(found))
        sums = np.stack([np.bincount(own, c, len(found)) for c in rows.T], axis=1)
        found = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], found)
    return found


def nearest(rows: np.ndarray, found: np.ndarray) -> np.ndarray:
    return ((found**2).sum(axis=1) - 2 * rows @ found.T).argmin(axis=1)


def visited(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in falling order of their centroids' summed products, until they hold ``wanted`` vectors."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    one, two = first[a].tolist(), second[b].tolist()
    rows, columns = a.tolist(), b.tolist()
    out, held = [], 0
    heap = [(-one[0] - two[0], 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = rows[i] * len(second) + columns[j]
        if sizes[cell]:
            out.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(two):
            heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
    return out


def needed_share(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> float:
    """Part of all vectors to visit so that ``recall`` of the ``k`` nearest ones in the sample are among them."""
    if len(sample) <= k + 1:
        return 1.0
    half = books[0].shape[1]
    cell = nearest(sample[:, :half], books[0]) * len(books[1]) + nearest(sample[:, half:], books[1])
    sizes = np.bincount(cell, minlength=len(books[0]) * len(books[1]))
    needed = []
    for row, asked in enumerate(sample[:TRIED]):
        score = sample @ asked
        score[row] = -np.inf
        best = cell[np.argpartition(-score, k)[:k]]
        order = np.argsort(-np.add.outer(books[0] @ asked[:half], books[1] @ asked[half:]).ravel(), kind="stable")
        held = np.empty(len(order))
        held[order] = np.cumsum(sizes[order])
        needed.append(held[best])
    return float(np.quantile(np.concatenate(needed), recall)) / len(sample)


def nearest_neighbours(embeddings: DataFrame, queries: Column, k: int, recall: float = RECALL) -> DataFrame:
    """About the ``k`` other vectors with the largest inner products for every query.

    ``queries`` is a condition on ``vec_id``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the exact product; equal scores go by
    the smaller ``vec_id``. See ``vectors.usable`` for rows that take no part;
    zero vectors don't either. Shorter vectors count as if they ended in zeros.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "multi-index")
    rows = usable(embeddings, zero=False)
    total, width = rows.agg(F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(2))).first()
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"], width)
    half = width // 2
    books = centroids(sample[:, :half], CENTROIDS), centroids(sample[:, half:], CENTROIDS, 1)
    pairs = len(books[0]) * len(books[1])
    share = needed_share(sample, books, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["embedding"], width)
            cell = nearest(vectors[:, :half], books[0]) * len(books[1]) + nearest(vectors[:, half:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["vec_id", "embedding", "cell"])

    index = stored(rows.mapInArrow(place, "vec_id bigint, embedding array<double>, cell int"), f"{folder}/index")
    sizes = np.zeros(pairs, np.int64)
    for cell, count in index.groupBy("cell").count().collect():  # one row a cell
        sizes[cell] = count
    # Cells share a block as long as they fit; a larger one is spread over several.
    blocks: list[tuple[int, int]] = []
    free = at = 0
    for size in sizes.tolist():
        if size > free:
            at, free = at + bool(blocks), BLOCK
        parts = max(1, -(-size // BLOCK))
        blocks.append((at, parts))
        at, free = at + parts - 1, free - size if parts == 1 else 0
    wanted = max(k + 1, int(np.ceil(share * total)))
    number = index.where(queries).count()
    query_blocks = max(1, -(-number // QUERY_BLOCK))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["embedding"], width)
            scores = vectors[:, :half] @ books[0].T, vectors[:, half:] @ books[1].T
            out: list[tuple[int, int, list[int]]] = []
            for row, (one, two) in enumerate(zip(*scores)):
                by_block: dict[int, list[int]] = {}
                for cell in visited(one, two, sizes, wanted):
                    first, parts = blocks[cell]
                    for block in range(first, first + parts):
                        by_block.setdefault(block, []).append(cell)
                out += [(row, block, cells) for block, cells in by_block.items()]
            take, block, cells = zip(*out) if out else ((), (), ())
            chosen = batch.select(["vec_id", "embedding"]).take(pa.array(take, pa.int64()))
            columns = [*chosen.columns, pa.array(block, pa.int32()), pa.array(cells, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "block", "cells"])

    def rerank(left: pa.Table, right: pa.Table) -> pa.Table:
        asked, ids, cell = left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), right["cell"].to_numpy()
        best = Best(asked, k)
        if len(asked) and len(ids):
            one, two = matrix(left["embedding"], width), matrix(right["embedding"], width)
            lists = left["cells"].combine_chunks()
            owner = np.repeat(np.arange(len(asked)), lists.value_lengths().to_numpy())
            named = lists.flatten().to_numpy()
            for own in np.unique(cell):
                askers, inside = owner[named == own], np.flatnonzero(cell == own)
                if len(askers):
                    best.add(askers, ids[inside], one[askers] @ two[inside].T)
        return best.table()

    part = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    asked = (
        index.where(queries)
        .mapInArrow(ask, "vec_id bigint, embedding array<double>, block int, cells array<int>")
        .withColumn("part", part)
    )
    layout = spark.createDataFrame([(c, b, p) for c, (b, p) in enumerate(blocks)], "cell int, first int, parts int")
    data = index.join(F.broadcast(layout), "cell").select(  # one row a cell
        "vec_id",
        "embedding",
        "cell",
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"),
    )
    met = asked.groupBy("block", "part").cogroup(data.groupBy("block", "part")).applyInArrow(rerank, FOUND)
    return ranked(met, k)
