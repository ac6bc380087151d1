"""Exact highest inner products without random access.

Each component of the vectors is a sorted list. The lists are read in step,
from the end that a query's sign prefers; what has been read gives every vector
a lower and an upper bound of its score, and reading stops for a query when few
vectors can still reach its best ones. Only those get their full scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewpay.llm.tables import each, fresh, part, written
from crewpay.llm.vectors import one_each, usable

SCALE = 64
# Vectors in a block of lists, at most; small tables still make LEAST_BLOCKS.
BLOCK, LEAST_BLOCKS = 4096, 16
QUERIES = 2048
# Shares of the lists read before each look at the bounds.
DEPTHS = (0.15, 0.3, 0.5, 0.75)


def best_scores(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the positions of all vectors that may be among its ``k``
    highest inner products, with ties; whole numbers, below 2**53 in sum."""
    n = len(vectors)
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(vectors, axis=0)
    least, most = lists[0], lists[-1]
    found: list[np.ndarray] = [np.arange(n)] * len(queries)
    open_ = np.arange(len(queries) if n > k else 0)
    for depth in DEPTHS:
        if not len(open_):
            break
        read = min(n - 1, int(n * depth))
        high, low = lists[n - 1 - read], lists[read]
        p, m = plus[open_], minus[open_]
        upper = p @ np.maximum(vectors, high).T + m @ np.minimum(vectors, low).T
        lower = p @ np.where(vectors >= high, vectors, least).T
        lower += m @ np.where(vectors <= low, vectors, most).T
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        alive = upper >= bar[:, None]
        for row in range(len(open_)):
            found[open_[row]] = np.flatnonzero(alive[row])
        open_ = open_[alive.sum(axis=1) > 4 * k]
    return found


def _search(k: int):
    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        queries, vectors = np.stack(asked.x.to_list()), np.stack(held.x.to_list())
        ids = held.vec_id.to_numpy()
        small = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] < 2**53
        # One more than asked for: a query finds itself.
        near = (
            best_scores(queries.astype(float), vectors.astype(float), k + 1)
            if small
            else [np.arange(len(ids))] * len(queries)
        )
        out = []
        for query_id, query, rows in zip(asked.vec_id, queries, near, strict=True):
            rows = rows[ids[rows] != query_id]
            scores = vectors[rows] @ query
            best = np.lexsort((ids[rows], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(out)

    return run


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest scores of each query among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows
    used as queries. A component x counts as floor(64 * x), the score is the
    inner product, and ties go to the smaller id. Vectors that are null or hold
    null or non-finite components take no part, and vectors are only compared
    with others of their length. Rows that repeat an id count as one; of different
    vectors the smallest is taken. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, fewer than ``k`` rows if there are fewer vectors.

    Queries and vectors meet block by block; a block passes on its own ``k``
    best rows for each query, from which the final ones are taken.
    """
    whole = written(
        one_each(usable(vectors, is_query.alias("asked")), F.bool_or("asked").alias("asked"))
        .withColumn("x", F.transform("x", lambda v: F.floor(v * SCALE)))
        .withColumn("dims", F.size("x")),
        "vectors",
    )
    size = whole.agg(F.count("*"), F.count_if("asked")).first()
    blocks, groups = max(LEAST_BLOCKS, -(-size[0] // BLOCK)), max(1, -(-size[1] // QUERIES))
    key = ["dims", "i", "j"]
    left = whole.where("asked").select(*fresh("vec_id", "x", "dims"), part("vec_id", F.lit(groups)).alias("i"), each(F.lit(blocks)).alias("j"))
    right = whole.select(*fresh("vec_id", "x", "dims"), each(F.lit(groups)).alias("i"), part("vec_id", F.lit(blocks)).alias("j"))
    tasks = blocks * groups
    found = (
        left.repartition(tasks, *key)
        .groupBy(*key)
        .cogroup(right.repartition(tasks, *key).groupBy(*key))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
