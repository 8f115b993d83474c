"""What the vector searches share: usable rows, blocks of them, and the best scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score double"


def usable(embeddings: DataFrame, zero: bool = True) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared, one for each ``vec_id``.

    Left out are rows without ``vec_id`` and vectors that are NULL, or hold a
    NULL, NaN or infinite component, or (unless ``zero``) nothing but zeros.
    """
    limit = F.lit(float("inf"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    if not zero:
        fine = fine & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return rows.where(F.col("vec_id").isNotNull() & fine).dropDuplicates(["vec_id"])


def matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """A row for each vector, filled up with zeros to the longest or to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


class Best:
    """The ``k`` highest scores of each query so far; of equal scores the smaller ids."""

    def __init__(self, queries: np.ndarray, k: int, kind: type = np.float64):
        self.queries, self.k = queries, k
        self.none = -np.inf if kind is np.float64 else np.iinfo(kind).min + 1  # which can change its sign
        self.scores = np.full((len(queries), k), self.none, kind)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer the vectors ``ids`` to the queries ``rows``, at ``scores`` (queries by vectors)."""
        scores = np.where(self.queries[rows][:, None] == ids, self.none, scores)
        least = self.scores[rows, -1]
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > self.none))
        touched = np.unique(row)
        old = np.repeat(touched, self.k)
        row = np.concatenate((old, row))
        score = np.concatenate((self.scores[rows[touched]].ravel(), scores[row[len(old) :], column]))
        ids = np.concatenate((self.ids[rows[touched]].ravel(), ids[column]))
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < self.k
        self.scores[rows[row[top]], place[top]] = score[top]
        self.ids[rows[row[top]], place[top]] = ids[top]

    def table(self) -> pa.Table:
        found = self.scores > self.none
        query = np.broadcast_to(self.queries[:, None], found.shape)
        return pa.table({"query_id": query[found], "vec_id": self.ids[found], "score": self.scores[found]})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's results, with ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
