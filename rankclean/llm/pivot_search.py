"""Exact search for the largest inner products, with distances to pivots ruling candidates out.

The distances of all vectors to some pivots are computed once. For a query
they bound its distance to every vector from below, and so the inner product
from above. Vectors are evaluated in the order of that bound until no
remaining one can enter the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankclean.llm.vector_blocks import best_matches, best_of, usable_vectors

PIVOTS = 32
FIRST_BATCH = 256


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def pivot_search(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, itself left out."""
    pivots = vectors[np.linspace(0, len(vectors) - 1, min(PIVOTS, len(vectors))).astype(int)]
    table, asked = np.ascontiguousarray(_distances(vectors, pivots).T), _distances(queries, pivots)
    squares, own_squares = (vectors ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    largest = max(squares.max(), own_squares.max())
    # By so much at most, rounding changes a sum of products; bounds leave room for it.
    error = 4 * (vectors.shape[1] + 3) * np.finfo(float).eps * largest
    # Doubles hold all products and their sums exactly below 2**53, and are faster than integers.
    number = np.float64 if largest < 2 ** 53 else np.int64
    whole, whole_queries = vectors.astype(number, copy=False), queries.astype(number, copy=False)
    out = []
    for query, square, own, query_id in zip(whole_queries, own_squares, asked, query_ids):
        apart = np.zeros(len(vectors))
        for line, distance in zip(table, own):
            np.maximum(apart, np.abs(line - distance), out=apart)
        apart = np.maximum(0, apart - 2 * np.sqrt(error))
        bound = (square + squares - apart ** 2) / 2 + error + 1
        bound[ids == query_id] = -np.inf
        order = np.argsort(-bound)
        order = order[:len(order) - np.count_nonzero(ids == query_id)]
        rows, scores, at, step = order[:0], np.zeros(0, number), 0, FIRST_BATCH
        while at < len(order) and (len(rows) < k or bound[order[at]] >= scores[-1]):
            batch = order[at:at + step]
            rows, scores = best_of(np.concatenate([scores, whole[batch] @ query]), np.concatenate([rows, batch]), k)
            at, step = at + step, step * 2
        out.append((rows, scores.astype(np.int64)))
    return out


def largest_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose id is divisible by ``every``, exactly the ``k`` others of largest integer inner product.

    Components count as floor(256 x). Null vectors and those that hold null or
    non-finite numbers take no part. Other columns are ignored. Results are
    exact while squared lengths stay under 2**63.
    """
    whole = usable_vectors(vectors).withColumn("embedding", F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")))
    return best_matches(whole, every, k, pivot_search, "long")
