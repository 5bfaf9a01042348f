"""Exact top-k search by inner product with MaxScore pruning over postings.

The dimensions act as query terms. Each shard holds, window by window, a list of the vectors
that have a term and their values. A term can add at most the query's weight times the
largest value of that sign in the window. The terms with the smallest such bounds, as long as
they cannot reach the k-th best score together, are non-essential: a vector that has none of
the others cannot be in the result. So only the postings of essential terms are read. The
other terms are probed for vectors that are still competitive, largest bounds first. The k-th
best score rises from window to window; long vectors come first, so that it rises early.

Queries and vectors are dealt to a grid of tasks, each with one block of queries and one
shard; the shards' best are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varda.operators.dedup import keep_first
from varda.session import materialize
from varda.sources.tables import read_table

SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
#: Vectors searched between two updates of the score to reach.
WINDOW_ROWS = 4096


class PostingsWindow:
    """Postings of some vectors: for each term, the rows that have it and their values.

    Integers up to 2^53 in double precision, so all sums are exact.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.by_term, self.ids = np.ascontiguousarray(vectors.T), ids
        self.high, self.low = vectors.max(axis=0), vectors.min(axis=0)
        self.postings = [self._posted(values) for values in self.by_term]

    @staticmethod
    def _posted(values: np.ndarray) -> tuple[slice | np.ndarray, np.ndarray]:
        """A term that most vectors have is posted for all of them, which needs no row numbers."""
        rows = np.flatnonzero(values)
        rows = slice(None) if 2 * len(rows) > len(values) else rows
        return rows, values[rows]

    def search(self, query: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of all vectors that reach ``floor``, and how many values were read."""
        highest = np.maximum(query * self.high, query * self.low)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(highest[terms], kind="stable")]
        split = int(np.searchsorted(np.maximum.accumulate(np.cumsum(highest[terms])), floor))
        essential, others = terms[split:], terms[:split][::-1]
        scores, met, read = np.zeros(len(self.ids)), np.full(len(self.ids), split == 0), 0
        for term in essential:
            rows, values = self.postings[term]
            scores[rows] += query[term] * values
            met[rows] = True
            read += len(values)
        rest = highest[others].sum()
        rows = np.flatnonzero(met & (scores + rest >= floor))
        scores = scores[rows]
        for term in others:
            competitive = np.flatnonzero(scores + rest >= floor)
            if 4 * len(competitive) < 3 * len(rows):
                rows, scores = rows[competitive], scores[competitive]
            scores += query[term] * self.by_term[term].take(rows)
            read += len(rows)
            rest -= highest[term]
        reached = scores >= floor
        rows, scores = rows[reached], scores[reached]
        return self.ids[rows], scores, read


class ShardIndex:
    """The postings of one shard; ``values_read`` counts what its searches had to look at."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.argsort(-np.square(vectors).sum(axis=1), kind="stable")
        parts = np.split(order, range(WINDOW_ROWS, len(order), WINDOW_ROWS))
        self.windows = [PostingsWindow(vectors[rows], ids[rows]) for rows in parts]
        self.values_read = 0

    def search(self, query: np.ndarray, query_id: int, k: int) -> np.ndarray:
        """Id and score of the k best vectors, best first, equal scores by smaller id.

        The query's own id is left out.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for window in self.windows:
            floor = scores[-1] if len(scores) == k else -np.inf
            new_ids, new_scores, read = window.search(query, floor)
            self.values_read += read
            other = new_ids != query_id
            ids, scores = np.append(ids, new_ids[other]), np.append(scores, new_scores[other])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return np.column_stack([ids, scores.astype(np.int64)])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def top_k_search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of each query row with all rows of other ids.

    ``vectors`` has ``vec_id`` and ``terms``, an array of integers; shorter arrays count as
    filled with zeros, rows with a null take no part, and of rows with equal ids the one
    with the smallest array counts. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.
    """
    vectors = materialize(keep_first(vectors.select("vec_id", "terms").dropna(), ["vec_id"], ["terms"]))
    queries = vectors.where(is_query)
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    asked = queries.withColumn("block", part_of(blocks)).withColumn("shard", all_of(shards))
    dealt = vectors.withColumn("shard", part_of(shards)).withColumn("block", all_of(blocks))

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 3), np.int64)]
        if len(shard):
            width = max(shard["terms"].map(len).max(), queries["terms"].map(len).max() if len(queries) else 0)
            index = ShardIndex(_matrix(shard["terms"], width), shard["vec_id"].to_numpy())
            for query_id, query in zip(queries["vec_id"], _matrix(queries["terms"], width)):
                best = index.search(query, query_id, k)
                found.append(np.column_stack([np.full(len(best), query_id), best]))
        return pd.DataFrame(np.concatenate(found).astype(np.int64), columns=["query_id", "vec_id", "score"])

    best = (
        asked.groupBy("block", "shard")
        .cogroup(dealt.groupBy("block", "shard"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    # Spark keeps the k best of each query before the shuffle, too.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embedding: Column, scale: int = 1024) -> Column:
    """Integer terms of a vector: each component times ``scale``, rounded down.

    Null if a component is null or not finite.
    """
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The k nearest embeddings of every row whose id is divisible by ``every``, among all rows."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("terms"))
    return top_k_search(vectors, F.col("vec_id") % every == 0, k)
