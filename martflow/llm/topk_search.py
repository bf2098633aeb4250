"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

For every dimension the candidates are sorted by value. A query reads all lists from its
favourable end, scores each candidate it meets for the first time in full, and stops once
the best score that an unseen candidate could have is below its k-th best score so far.

Candidates and queries are cut into blocks of bounded size. Each pair of blocks is a task,
and the best of all blocks are merged, so no machine holds the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.sources.stage import stage
from martflow.sources.tables import read_table

#: Vectors in one block of candidates or queries.
CANDIDATES, QUERIES = 8192, 4096
#: Entries that a query reads from each list before it first compares its bounds.
DEPTH = 64
EXACT = 2.0**53


def scaled(vector: Column, factor: int) -> Column:
    """Whole-number components: the floor of ``factor`` times each."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")))


def is_finite(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query, candidate, score) of each query's ``k`` best candidates in one block."""
    rows, found = len(ids), []
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    table, asked = (vectors.astype(float), queries.astype(float)) if largest < EXACT else (vectors, queries)
    up, down = order.T.copy(), order[::-1].T.copy()
    for query_id, query, wanted in zip(query_ids, queries, asked, strict=True):
        fresh = ids != query_id
        seen, scores = np.zeros(0, np.int64), np.zeros(0, table.dtype)
        read, depth = 0, DEPTH
        rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        while True:
            stop = min(depth, rows)
            met = np.zeros(rows, bool)
            met[up[rising, read:stop]] = True
            met[down[falling, read:stop]] = True
            if stop == rows:
                met[:] = True
            new = np.flatnonzero(met & fresh)
            fresh[new] = False
            seen, scores = np.concatenate([seen, new]), np.concatenate([scores, table[new] @ wanted])
            if len(seen) >= k:
                least = np.partition(scores, -k)[-k]
                kept = scores >= least
                seen, scores = seen[kept], scores[kept]
            if stop == rows or not fresh.any():
                break
            if len(seen) >= k and least > lists[stop, rising] @ query[rising] + lists[rows - 1 - stop, falling] @ query[falling]:
                break
            read, depth = stop, 2 * depth
        first = np.lexsort((ids[seen], -scores))[:k]
        found += [(query_id, ids[seen[i]], int(scores[i])) for i in first]
    return found


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both frames have ``vec_id`` and ``vector``, an array of whole numbers; shorter ones
    count as ending in zeros. A vector isn't compared with itself. Equal scores go to the smaller id. Queries without
    any other vector have no rows. Repeated rows of one id may be found more than once.
    """
    columns = ["vec_id", "vector"]
    vectors, queries = stage(vectors.select(columns), "vectors"), stage(queries.select(columns), "queries")
    blocks, groups = (-(-df.count() // size) or 1 for df, size in ((vectors, CANDIDATES), (queries, QUERIES)))
    numbered = lambda df, n, name: df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = numbered(vectors, blocks, "block").select("*", every(groups, "part"))
    right = numbered(queries, groups, "part").select("*", every(blocks, "block"))

    def task(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked):
            width = max(candidates["vector"].map(len).max(), asked["vector"].map(len).max())
            table, wanted = matrix(candidates["vector"], width), matrix(asked["vector"], width)
            found = best_of_block(candidates["vec_id"].to_numpy(), table, asked["vec_id"].to_numpy(), wanted, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    best = pairs.applyInPandas(task, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20, factor: int = 64) -> DataFrame:
    """The ``k`` nearest of all embeddings for those whose id is divisible by ``every``.

    Embeddings that are missing, or have missing or infinite components, take no part.
    """
    table = read_table(spark, data_dir, "embeddings").filter(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding"), factor).alias("vector"))
    return search(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
