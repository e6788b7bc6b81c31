"""Exact top-k search by inner product, with each query's kth best score found from histograms.

Every pass scores all candidates against a bounded group of queries, as matrix
products.  It counts per query how many scores fall into each bin of the range
that still holds the kth best; the next pass splits that bin.  Once bins are
one score wide, the candidates that reach the kth score are the result, and
ties go to the smallest ids.  Only counts and results leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

BINS = 4096
BLOCK_ROWS = 2048
# Query vectors that are broadcast at a time; more queries take more passes.
GROUP_VALUES = 4_000_000


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, as blocks of vectors of one length."""
    ids, lists = batch.column("id").to_numpy(), batch.column("vector")
    lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) // BLOCK_ROWS)):
            yield ids[part], values[starts[part][:, None] + np.arange(length)]


class _Queries:
    """A group of queries of one vector length, and the score range [low, low + BINS * width) still open for each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, largest: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.bound = np.abs(vectors).sum(axis=1) * largest
        # Doubles hold these products exactly up to 2^53.
        self.exact = np.float64 if self.bound.max(initial=0) < 1 << 53 else np.int64
        self.low = -self.bound
        self.width = (2 * self.bound + BINS) // BINS

    def scores(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Query numbers and their scores against the candidates; a query's own row scores below everything."""
        given = vectors.astype(self.exact).T
        for start in range(0, len(self.ids), BLOCK_ROWS):
            part = slice(start, start + BLOCK_ROWS)
            scores = (self.vectors[part].astype(self.exact) @ given).astype(np.int64)
            if (own := np.isin(ids, self.ids[part])).any():
                columns = np.flatnonzero(own)
                scores[:, columns] = np.where(self.ids[part][:, None] == ids[columns], np.iinfo(np.int64).min, scores[:, columns])
            yield np.arange(start, start + len(scores)), scores


def _best_of_block(scores: np.ndarray, k: int) -> np.ndarray:
    """The kth best score of each row; the overall kth best is no lower."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), np.iinfo(np.int64).min)


def _groups(queries: DataFrame, largest: int) -> Iterator[_Queries]:
    """The queries, streamed through the driver in groups of bounded size."""
    held: dict[int, list] = {}
    for row in queries.toLocalIterator():
        own = held.setdefault(len(row["vector"]), [])
        own.append((row["id"], row["vector"]))
        if len(own) * (len(row["vector"]) + 1) >= GROUP_VALUES:
            yield _Queries(np.array([i for i, _ in own]), np.array([v for _, v in own], np.int64), largest)
            own.clear()
    for length, own in held.items():
        if own:
            yield _Queries(np.array([i for i, _ in own]), np.array([v for _, v in own], np.int64).reshape(-1, length), largest)


def top_k(queries: DataFrame, candidates: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """query_id, rank, vec_id, score: each query's k candidates with the highest inner product.

    Vectors are arrays of long; rows with a null id or vector take no part.
    Only vectors of one length are compared, a candidate with the query's own
    id never counts, and equal scores rank by smaller id.  A query with fewer
    candidates returns them all.
    """
    spark = candidates.sparkSession
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")]
    queries, candidates = (df.select(*columns).dropna() for df in (queries, candidates))
    largest = candidates.select(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()[0] or 0
    found = [_search(candidates, group, k) for group in _groups(queries, largest)]
    schema = "query_id long, rank int, vec_id long, score long"
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def _search(candidates: DataFrame, group: _Queries, k: int) -> DataFrame:
    context = candidates.sparkSession.sparkContext
    while True:
        shared = context.broadcast(group)
        counted = candidates.mapInArrow(lambda batches, s=shared: _histograms(batches, s.value, k), "query int, bin int, n long")
        counted = counted.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        reached = counted.withColumn("above", above).filter(F.col("above") >= k).groupBy("query").agg(F.max("bin").alias("bin"))
        width = group.width.copy()
        full = np.zeros(len(group.ids), bool)
        for query, bin_ in reached.collect():  # a row for each query of the group
            full[query] = True
            group.low[query] += bin_ * width[query]
            group.width[query] = -(-width[query] // BINS)
        group.width[~full] = 1  # fewer than k candidates: all of them count
        if (width[full] == 1).all():
            break
    shared = context.broadcast(group)
    best = candidates.mapInArrow(lambda batches: _reaching(batches, shared.value, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return stored(ranked.select("query_id", "rank", "vec_id", "score"), "top-k")


def _histograms(batches: Iterator[pa.RecordBatch], group: _Queries, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, vectors in _vectors(batch):
            if vectors.shape[1] != group.vectors.shape[1]:
                continue
            for numbers, scores in group.scores(ids, vectors):
                low, width = group.low[numbers], group.width[numbers]
                row, column = np.nonzero(scores >= np.maximum(_best_of_block(scores, k), low)[:, None])
                bins = np.minimum((scores[row, column] - low[row]) // width[row], BINS - 1)
                cells, n = np.unique(numbers[row] * BINS + bins, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((cells // BINS).astype(np.int32)), pa.array((cells % BINS).astype(np.int32)), pa.array(n)], ["query", "bin", "n"])


def _reaching(batches: Iterator[pa.RecordBatch], group: _Queries, k: int) -> Iterator[pa.RecordBatch]:
    """Candidates that reach their query's kth score; of a block, no more than k for each query."""
    for batch in batches:
        for ids, vectors in _vectors(batch):
            if vectors.shape[1] != group.vectors.shape[1]:
                continue
            for numbers, scores in group.scores(ids, vectors):
                row, column = np.nonzero(scores >= np.maximum(_best_of_block(scores, k), group.low[numbers])[:, None])
                order = np.lexsort((ids[column], -scores[row, column], row))
                row, column = row[order], column[order]
                first = np.searchsorted(row, row)
                keep = np.arange(len(row)) - first < k
                row, column = row[keep], column[keep]
                yield pa.RecordBatch.from_arrays([pa.array(group.ids[numbers[row]]), pa.array(ids[column]), pa.array(scores[row, column])], ["query_id", "vec_id", "score"])
