"""Exact search for the vectors with the largest inner products, pruned by segment statistics.

A vector is cut into segments, each summed up by its mean and standard deviation.  From these alone follows a bound
that no inner product exceeds (equally: a lower bound of the distance, for given lengths).  Bounds are computed from
coarse to fine segments; only pairs whose bound still reaches the query's current k-th best score go on to the next
level, and only the last survivors are multiplied out.

Queries and candidates are dealt to the cells of a grid, so that every query meets every candidate in exactly one
cell and no cell holds more than a block of each; the best of each cell then compete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that the product of two rows bounds the inner product."""
    bounds = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    length = np.diff(bounds)
    mean = np.add.reduceat(vectors, bounds[:-1], axis=1) / length
    square = np.add.reduceat(vectors * vectors, bounds[:-1], axis=1) / length
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0))], 1) * np.sqrt(np.tile(length, 2))


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(query id, id, score)`` of each query's ``k`` best candidates other than itself; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    found = []
    for q in range(len(queries)):
        other = np.flatnonzero(ids != query_ids[q])
        if not len(other):
            continue
        bound = levels[0][1][other] @ levels[0][0][q]
        # the k best scores among the most promising candidates set the mark to reach
        first = other[np.argpartition(-bound, min(8 * k, len(other)) - 1)[:8 * k]]
        scores = vectors[first] @ queries[q]
        mark = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        slack = 1e-9 * np.abs(bound).max() + 1e-9
        left = other[bound >= mark - slack]
        for of_queries, of_vectors in levels[1:]:
            left = left[of_vectors[left] @ of_queries[q] >= mark - slack]
        scores = vectors[left] @ queries[q]
        best = left[np.argsort(-scores, kind="stable")[:k]]
        found.append((np.full(len(best), query_ids[q]), ids[best], vectors[best] @ queries[q]))
    return tuple(map(np.concatenate, zip(*found))) if found else (ids[:0], ids[:0], np.zeros(0))


def top_matches(df: DataFrame, is_query: str, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` largest inner products of each query with all other rows.

    Components are turned into whole numbers, ``floor(scale * x)``, so scores are exact and don't depend on the order
    of summing.  ``is_query`` is a SQL condition on ``df``.  Ties go to smaller keys.  Vectors that are NULL or hold a
    NULL or non-finite component take no part, nor do rows with a NULL key; only vectors of equal dimension are
    compared.  Rows with equal key and vector count once; rows of one key are never matched with each other.
    """
    usable = F.forall(df[vector], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.where(df[key].isNotNull() & usable & (F.size(df[vector]) > 0))
            .select(df[key].alias("id"), F.transform(df[vector], lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
                    F.coalesce(F.expr(is_query), F.lit(False)).alias("is_query")).dropDuplicates(["id", "v"]))
    size = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = 1 + size[0] // CANDIDATE_BLOCK, 1 + size[1] // QUERY_BLOCK
    at = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = (rows.where("is_query").select("id", "v", F.size("v").alias("d"), at(down, 1).alias("y"), every(across).alias("x")))
    others = rows.select("id", "v", F.size("v").alias("d"), at(across, 2).alias("x"), every(down).alias("y"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(t: pa.Table) -> np.ndarray:
            return t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        if not left.num_rows or not right.num_rows:
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            found = best_in_block(left["id"].to_numpy(), matrix(left), right["id"].to_numpy(), matrix(right), k)
        return pa.table({"query_id": found[0], "id": found[1], "score": found[2].astype(np.int64)})

    cells = queries.groupBy("d", "x", "y").cogroup(others.groupBy("d", "x", "y"))
    best = cells.applyInArrow(compare, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
