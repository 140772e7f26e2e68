"""Vector searches on numbers and widths where shortcuts go wrong, against all inner products. The vectors are made up for the tests."""

import numpy as np
import pytest

from rankclean.llm import collision_search, pivot_search


@pytest.mark.parametrize("size", [1.0, 1e5, 1e6])
def test_largest_products_are_exact_for_vectors_of_any_length(spark, size):
    x = np.random.default_rng(5).normal(size=(400, 32)) * size
    whole = [[int(v) for v in row] for row in np.floor(256 * x)]
    product = lambda a, b: sum(p * q for p, q in zip(whole[a], whole[b]))
    expected = [(q, rank, k, product(q, k)) for q in range(0, 400, 50) for rank, k in enumerate(
        sorted((k for k in range(400) if k != q), key=lambda k: (-product(q, k), k))[:5], 1)]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in pivot_search.largest_products(vectors).orderBy("query_id", "rank").collect()] == expected


@pytest.mark.parametrize("width", [64, 768])
def test_nearest_vectors_are_found_where_all_are_about_as_far(width):
    x, ids = np.random.default_rng(6).normal(size=(2000, width)), np.arange(2000)
    queries = ids[::20]
    hits = []
    for q, (rows, _) in zip(queries, collision_search.collision_search(x[queries], x, queries, ids, 20)):
        products = x @ x[q]
        products[q] = -np.inf
        hits.append(len(set(rows) & set(np.argsort(-products)[:20])) / 20)
    assert np.mean(hits) >= 0.97 and min(hits) >= 0.8
