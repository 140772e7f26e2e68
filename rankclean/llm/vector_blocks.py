"""Searches of a query set against all vectors, in pairs of blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384
QUERY_BLOCK = 4_096
#: Finds the ``k`` best rows for each query: (queries, vectors, own row of each query or -1, ids, k) -> rows and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector is there and holds finite numbers only."""
    return vectors.select("vec_id", "embedding").where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")


def _matrix(column: pd.Series) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), max(map(len, column))))
    for row, vector in zip(out, column):
        row[:len(vector)] = vector
    return out


def best_matches(vectors: DataFrame, every: int, k: int, search: Search, score_type: str) -> DataFrame:
    """For each query, a vector whose id is divisible by ``every``, its ``k`` best other vectors.

    Returns query_id, rank (from 1), vec_id and score, ties going to the smaller vec_id.
    """
    rows = vectors.count()
    blocks, query_blocks = 1 + rows // BLOCK, 1 + rows // every // QUERY_BLOCK
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    index = vectors.withColumn("i", deal(blocks)).withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = (vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
                                                                deal(query_blocks).alias("qj"))
               .withColumn("qi", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def match(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            ids, x, q = held["vec_id"].to_numpy(), _matrix(held["embedding"]), _matrix(asked["query"])
            width = max(x.shape[1], q.shape[1])
            x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
            query_ids = asked["query_id"].to_numpy()
            for query_id, (found, scores) in zip(query_ids, search(q, x, query_ids, ids, k)):
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = queries.groupBy("qi", "qj").cogroup(index.groupBy("i", "j")).applyInPandas(
        match, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(scores: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the scored rows, ties going to the smaller row."""
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
