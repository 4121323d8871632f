"""Exact search for the largest inner products, with vectors grouped by length.

A group's longest vector bounds every product in it, so a query's current k-th best score
turns into a cosine threshold for the group.  Above 1 the group is skipped; a high
threshold bounds single coordinates tightly and prunes by them; a low one only prunes by
length.  Every vector that is left gets its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.llm.common import stored

#: From this cosine threshold on, coordinates prune better than length.
BY_COORDINATE = 0.8
NONE = np.iinfo(np.int64).min


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` for each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _merge(scores, ids, new_scores, new_ids, k):
    """Per row the ``k`` best of both, by score, then smaller id."""
    scores, ids = np.concatenate([scores, new_scores], axis=1), np.concatenate([ids, new_ids], axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


class Searcher:
    """Keeps the ``k`` best candidates of each query while groups of vectors go by."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, queries, k
        self.lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), NONE + 1, np.int64)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.least = np.full(len(ids), -np.inf)  # known lower bounds of each k-th best score

    def _take(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Offer some vectors, ordered by id, to some queries."""
        exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.queries[rows]).max(initial=0)) * max(1, vectors.shape[1]) < 2**52
        left = self.queries[rows].astype(float if exact else np.int64)
        products = (left @ vectors.T.astype(left.dtype)).astype(np.int64)
        products[self.query_ids[rows][:, None] == ids] = NONE + 1
        better = products.max(axis=1, initial=NONE + 1) >= np.maximum(self.least[rows], self.scores[rows, -1])
        rows, products = rows[better], products[better]
        if not len(rows) or not len(ids):
            return
        k = min(self.k, len(ids))
        if exact and len(ids) * float(np.abs(products[products > NONE + 1]).max(initial=0)) < 2**52:
            # one number orders by score, then by smaller id
            order = np.argpartition(-(np.maximum(products, -(2**53) // len(ids)) * len(ids) - np.arange(len(ids))), k - 1, axis=1)[:, :k]
        else:
            order = np.argsort(-products, axis=1, kind="stable")[:, :k]
        found, found_ids = np.take_along_axis(products, order, axis=1), ids[order]
        found_ids = np.where(found > NONE + 1, found_ids, np.iinfo(np.int64).max)
        self.scores[rows], self.ids[rows] = _merge(self.scores[rows], self.ids[rows], found, found_ids, self.k)

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """One group of vectors of similar length."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        known = np.maximum(self.least, np.where(self.scores[:, -1] > NONE + 1, self.scores[:, -1].astype(float), -np.inf))
        with np.errstate(divide="ignore", invalid="ignore"):
            threshold = np.nan_to_num(known / (self.lengths * lengths.max()), nan=-1.0, posinf=2.0, neginf=-1.0) - 1e-9
            directions = np.nan_to_num(vectors / lengths[:, None])
        near = np.flatnonzero((threshold >= BY_COORDINATE) & (threshold <= 1))
        for row in near:
            cosine, query = threshold[row], self.queries[row] / self.lengths[row]
            left = np.arange(len(ids))
            for axis in np.argsort(-np.abs(query))[:3]:
                reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - query[axis] ** 2))) + 1e-9
                # a vector within the angle has this coordinate between cos(a + b) and cos(a - b)
                low = -1.0 if -query[axis] >= cosine else cosine * query[axis] - reach
                high = 1.0 if query[axis] >= cosine else cosine * query[axis] + reach
                left = left[(directions[left, axis] >= low) & (directions[left, axis] <= high)]
            if len(left):
                self._take(np.array([row]), vectors[left], ids[left])
        far = np.flatnonzero(threshold < BY_COORDINATE)
        for at in range(0, len(far), 512):
            rows = far[at : at + 512]
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.nan_to_num(known[rows] / self.lengths[rows], nan=-1.0, posinf=np.inf, neginf=-1.0).min()
            left = lengths >= shortest - 1e-6
            self._take(rows, vectors[left], ids[left])

    def found(self) -> pd.DataFrame:
        rows, places = np.nonzero(self.scores > NONE + 1)
        return pd.DataFrame({"query_id": self.query_ids[rows], "vec_id": self.ids[rows, places], "score": self.scores[rows, places]})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, group: int = 4096, block: int = 50_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, ties to the smaller id.

    ``queries`` are rows of the same shape; a query never finds rows of its own id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Vectors that are null or
    hold a null or non-finite component take no part.

    The queries are held in blocks of ``block`` rows, the only data that is broadcast; every
    block meets all vectors in one pass.  With several blocks, each is searched and its result
    stored before the next is read, so the driver holds one at a time.  Vectors are range-partitioned by length, longest
    first within a task, in groups of ``group``; equal lengths are spread by id.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), scaled_components(F.col(vector_col), scale).alias("vector")).where("id is not null and vector is not null")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_length = usable(vectors).withColumn("length", length).repartitionByRange(parts, F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length"))
    longest = usable(vectors).withColumn("length", length).orderBy(F.desc("length"), "id").limit(group).toPandas()
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // block))
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)").cast("int")
    by_length = by_length.select("id", "vector")
    if blocks > 1:
        by_length = stored(by_length)
    found = []
    for i in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toPandas()
        search, shared = _search(spark, some, longest, k, group)
        part = by_length.mapInPandas(search, "query_id long, vec_id long, score long")
        part = part.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        if blocks > 1:
            part = stored(part)
            shared.destroy()
        found.append(part)
    return reduce(DataFrame.unionByName, found)


def _search(spark, some: pd.DataFrame, longest: pd.DataFrame, k: int, group: int):
    queries, ids = _matrix(some["vector"]), some["id"].to_numpy(np.int64)
    # the longest vectors give every query a first lower bound, so that the other tasks can prune from the start
    first = Searcher(ids, _matrix(some["vector"], max(map(len, longest["vector"]), default=0)), k)
    if len(longest) and len(some):
        first.visit(longest["id"].to_numpy(np.int64), _matrix(longest["vector"], first.queries.shape[1]))
    least = np.where(first.scores[:, -1] > NONE + 1, first.scores[:, -1].astype(float), -np.inf)
    shared = spark.sparkContext.broadcast((ids, queries, least))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, least = shared.value
        searcher = None
        for batch in batches if len(ids) else ():
            for at in range(0, len(batch), group):
                rows = batch.iloc[at : at + group]
                vectors = _matrix(rows["vector"], queries.shape[1])
                if searcher is None or vectors.shape[1] > searcher.queries.shape[1]:
                    wider = Searcher(ids, np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1]))), k)
                    wider.least = least
                    if searcher is not None:
                        wider.scores, wider.ids = searcher.scores, searcher.ids
                    searcher = wider
                if vectors.shape[1] < searcher.queries.shape[1]:
                    vectors = _matrix(rows["vector"], searcher.queries.shape[1])
                searcher.visit(rows["id"].to_numpy(np.int64), vectors)
        if searcher is not None:
            yield searcher.found()

    return search, shared
