"""Approximate nearest neighbours by collision counting over single projections.

Each random projection keeps the vectors in sorted order. A query opens a
window around its own projection in every order and widens all of them step by
step. Vectors met in enough windows are candidates, which are verified exactly.
A query is done when its candidates have doubled without a nearer one among them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from rankclean.llm.vector_blocks import best_matches, best_of, usable_vectors

PROJECTIONS = 64
#: A candidate lies in the windows of at least this share of the projections.
COLLISIONS = 0.6
#: Windows widen at least until they give this share of a block as candidates, and ``k`` more.
CANDIDATES = 0.2
FIRST_WIDTH = 0.6
WIDENING = 1.25


def collision_search(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query, itself left out."""
    # One more coordinate gives all vectors the same length; the nearest ones then have the largest inner products.
    squares = (vectors ** 2).sum(axis=1)
    longest = squares.max()
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, longest - squares))]) / np.sqrt(longest)
    lengths = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
    directions = np.random.default_rng(11).normal(size=(lifted.shape[1], PROJECTIONS))
    projected = lifted @ directions
    centres = (queries / lengths) @ directions[:-1]
    orders = np.argsort(projected, axis=0, kind="stable")
    lines = np.take_along_axis(projected, orders, axis=0).T.copy()
    orders = np.ascontiguousarray(orders.T)
    wanted, needed = min(len(vectors), k + 1 + int(CANDIDATES * len(vectors))), int(COLLISIONS * PROJECTIONS)

    def ends(asked: np.ndarray, width: float, side: str) -> np.ndarray:
        """Where windows end in each order, one row for each query in ``asked``."""
        return np.stack([np.searchsorted(line, c + width, side) for line, c in zip(lines, centres[asked].T)], axis=1)

    met = np.zeros((len(queries), len(vectors)), np.uint8)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0))] * len(queries)
    # How many candidates each query had when the last of its nearest ones was found.
    settled = np.zeros(len(queries), int)
    asked, width = np.arange(len(queries)), FIRST_WIDTH
    low = high = ends(asked, 0.0, "left")
    while len(asked):
        new_low, new_high, open_still = ends(asked, -width, "left"), ends(asked, width, "right"), np.ones(len(asked), bool)
        for at, query in enumerate(asked):
            windows = [order[a:b] for order, a, b in zip(orders, new_low[at], low[at])]
            windows += [order[a:b] for order, a, b in zip(orders, high[at], new_high[at])]
            before = met[query] >= needed
            met[query] += np.bincount(np.concatenate(windows), minlength=len(vectors)).astype(np.uint8)
            candidates = met[query] >= needed
            rows, scores = found[query]
            new = np.flatnonzero(candidates & ~before & (ids != query_ids[query]))
            found[query] = best_of(np.concatenate([scores, vectors[new] @ queries[query]]), np.concatenate([rows, new]), k)
            count = np.count_nonzero(candidates)
            if not np.array_equal(found[query][0], rows):
                settled[query] = count
            open_still[at] = count < min(len(vectors), max(wanted, 2 * settled[query]))
        asked, low, high = asked[open_still], new_low[open_still], new_high[open_still]
        width *= WIDENING
    return found


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """For each vector whose id is divisible by ``every``, about the ``k`` others of largest inner product.

    ``vectors`` has vec_id and embedding. Null and zero vectors and those that
    hold null or non-finite numbers take no part. Equal vectors all count; with
    fewer than ``k`` others, all are returned. Other columns are ignored.
    """
    some = usable_vectors(vectors).where("exists(embedding, x -> x <> 0)")
    return best_matches(some, every, k, collision_search, "double")
