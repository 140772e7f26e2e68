"""Connected components of a link table, by repeated joins that end in stars around the smallest ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _hook(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
    lowest = near.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    own = lowest.where("low < u").select(F.col("low").alias("a"), F.col("u").alias("b"))
    return (edges.join(lowest, "u").where("low < v").select(F.col("low").alias("a"), F.col("v").alias("b"))
            .union(own).distinct())


def connected_components(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """The component of every id in ``links`` (a, b), as rows (id, component), component being the smallest id.

    Larger neighbours are hooked to the smallest one, then smaller neighbours
    are, until nothing changes. The number of rounds grows with the logarithm
    of the longest chain. Repeated links and links of an id with itself do no harm.
    """
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges, before, step = workspace.store(edges, f"{name}_0"), None, 0
    while (now := _state(edges)) != before:
        before, step = now, step + 1
        down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        both = down.union(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
        large = _hook(both.where("v > u"), both)
        down = large.select(F.col("b").alias("u"), F.col("a").alias("v"))
        edges = workspace.store(_hook(down, down), f"{name}_{step}")
        workspace.drop(f"{name}_{step - 1}")
    return edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component")).union(
        edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
