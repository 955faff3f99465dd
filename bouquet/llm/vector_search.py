"""Exact top-k inner products by reading sorted lists, without random access.

In each block of vectors, every component has a list of its values in order.
The lists are read from the end that suits the sign of the query's component,
all to the same depth, which grows step by step.  What has been read of a
vector bounds its score from below and above; once the k-th best lower bound
beats the upper bounds of all but a few, reading stops for that query, and only
these few get their final scores.

Queries and vectors meet in blocks of bounded size, each a task's work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _survivors(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
    """Which vectors may still be among each query's k best, after reading as deep as needed.

    ``own`` marks pairs that don't count (a query and itself).
    """
    n, alive = len(vectors), ~own
    if n <= k:
        return alive
    lists = np.sort(vectors, axis=0)[::-1]
    reading, depth = np.arange(len(queries)), max(k, n // 16)
    while len(reading):
        last, first = lists[depth - 1], lists[n - depth]  # the last values read from either end, and all equal to them
        up, down = np.maximum(queries[reading], 0), np.minimum(queries[reading], 0)
        most = up @ np.maximum(vectors, last).T + down @ np.minimum(vectors, first).T
        least = up @ np.where(vectors >= last, vectors, lists[-1]).T + down @ np.where(vectors <= first, vectors, lists[0]).T
        least[own[reading]] = -np.inf
        bar = np.partition(least, n - k, axis=1)[:, n - k]
        alive[reading] &= most >= bar[:, None]
        if depth == n:
            break
        reading = reading[alive[reading].sum(axis=1) > 4 * k]
        depth = min(2 * depth, (depth + n + 1) // 2)
    return alive


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query: query_id, vec_id, score."""
    own = query_ids[:, None] == ids[None, :]
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2**53:
        queries, vectors = queries.astype(float), vectors.astype(float)
        alive = _survivors(queries, vectors, k, own)
    else:  # too large for doubles: integers, without bounds
        alive = ~own
    found = []
    for query_id, query, keep in zip(query_ids, queries, alive, strict=True):
        at = np.flatnonzero(keep)
        scores = vectors[at] @ query
        best = np.lexsort((ids[at], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = 8192, query_block: int = 2048) -> DataFrame:
    """For each query row, the ``k`` rows with the largest inner product: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; components count as floor(scale * x).
    Every other row is a candidate; ties go to the smaller id.  Rows without
    id or vector, or with a null, NaN or infinite component, take no part.
    Missing components of shorter vectors count as 0.  With fewer than ``k``
    candidates all are returned.  Equal ids count as the same vector's own.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and embedding is not null").where(whole).select(
        "vec_id",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("parts"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    size = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"), F.max(F.size("parts")).alias("width")).first()
    blocks, query_blocks, width = math.ceil((size["n"] or 1) / block), math.ceil((size["queries"] or 1) / query_block), size["width"] or 0
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("is_query").select("vec_id", "parts", "is_query", dealt(query_blocks).cast("int").alias("query_block"), everywhere(blocks).alias("block"))
    held = rows.select("vec_id", "parts", F.lit(False).alias("is_query"), everywhere(query_blocks).alias("query_block"), dealt(blocks).cast("int").alias("block"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((len(group), width), np.int64)
        for k_row, parts in enumerate(group["parts"]):
            table[k_row, : len(parts)] = parts
        asks, ids = group["is_query"].to_numpy(bool), group["vec_id"].to_numpy(np.int64)
        return best_in_block(ids[asks], table[asks], ids[~asks], table[~asks], k)

    found = asked.unionByName(held).groupBy("query_block", "block").applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
