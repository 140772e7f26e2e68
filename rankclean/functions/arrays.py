"""Turning array columns into rows without re-running the work that built them.

A plain ``explode`` of a computed array lets the optimizer infer a
``size(array) > 0`` filter and push it below the projection that computes the
array — with a second copy of that whole computation (user functions
included). :func:`unnest` uses the outer form and filters afterwards, which
keeps one evaluation and drops exactly the rows a plain ``explode`` drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POS = "_unnest_pos"


def unnest(df: DataFrame, array: str | Column, alias: str, keep: list | tuple = (),
           pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (named ``alias``), with the ``keep`` columns.

    ``pos`` names a column holding the 0-based element position. Null elements
    are kept at their positions; rows whose array is null or empty give no row.
    """
    p = pos or _POS
    out = df.select(*keep, F.posexplode_outer(array).alias(p, alias)).where(F.col(p).isNotNull())
    return out if pos else out.drop(p)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when its scan gives fewer tasks than the cluster has slots.

    Export tables store whole files per row, so a small table can sit in one
    Parquet row group and hence one task. Large tables already split into many
    scan tasks and are left as they are (no shuffle of their bytes).
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, key)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, for conditions over computed columns.

    A plain ``where`` is pushed below the projection that computes the columns
    it reads, with a copy of their whole expression inlined into the filter.
    Filtering on a generated flag keeps the filter above that projection, so
    every column is computed once per row.
    """
    return unnest(df, F.when(condition, F.array(F.lit(True))), "_keep", ["*"]).drop("_keep")
