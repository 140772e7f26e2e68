"""Quality reports, summaries and previews of cleaned tables.

Reports are single aggregations with map-side partial aggregation: a report
over any number of rows ships one small partial result per task, so a source
file or column holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankclean import config


def quality_report(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type, null count, table totals.

    ``''`` is not null. One pass computes every column's null count.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("null_count"))
               for i, f in enumerate(fields)]
    return counts.select(F.col("_rows").alias("total_rows"), F.inline(F.array(*entries))).select(
        "column_name", "data_type", "null_count", "total_rows",
        F.lit(len(fields)).cast("int").alias("total_columns"))


def quality_summary(df: DataFrame) -> DataFrame:
    """One row: rows, columns, null cells, numeric columns, ``_avg`` columns."""
    fields = df.schema.fields
    nulls = sum((F.count_if(F.col(f"`{f.name}`").isNull()) for f in fields), F.lit(0))
    numeric = sum(1 for f in fields if f.dataType.simpleString() in config.NUMERIC_TYPES)
    averages = sum(1 for f in fields if "_avg" in f.name)
    return df.agg(F.count(F.lit(1)).alias("total_rows"), nulls.cast("bigint").alias("total_nulls")).select(
        "total_rows", F.lit(len(fields)).cast("int").alias("total_columns"), "total_nulls",
        F.lit(numeric).cast("int").alias("numeric_columns"),
        F.lit(averages).cast("int").alias("avg_columns"))


def null_distribution(report: DataFrame) -> DataFrame:
    """Columns of a quality report that hold nulls, with their share of rows."""
    return report.where(F.col("null_count") > 0).select(
        "column_name", "null_count",
        F.try_divide(F.col("null_count").cast("double"), F.col("total_rows")).alias("null_share"))


def type_distribution(report: DataFrame) -> DataFrame:
    """Number of columns per data type of a quality report."""
    return report.groupBy("data_type").agg(F.count(F.lit(1)).cast("int").alias("n_columns"))


def quality_by_file(df: DataFrame, source: str, key: str | None = None) -> DataFrame:
    """Null count of every column in every source file (one grouped pass)."""
    columns = [c for c in df.columns if c not in (source, key)]
    grouped = df.groupBy(source).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(columns)]
    return grouped.select(F.col(source), "n_rows", F.inline(F.array(*entries))).select(
        source, "column_name", "n_rows", "null_count")


def helper_coverage(df: DataFrame, source: str, helpers: dict[str, str]) -> DataFrame:
    """Per source file and field: non-blank raw values and how many of them parsed.

    ``helpers`` maps each raw column to its parsed helper column. A value made
    only of white space (including U+3000) is blank. One grouped pass with
    map-side partial counts, then an unpivot of the small per-file result, so a
    file holding a third of all rows ships one partial row per task.
    """
    fields = list(helpers)
    counts = []
    for i, raw in enumerate(fields):
        present = F.col(f"`{raw}`").isNotNull() & (
            F.regexp_replace(F.col(f"`{raw}`"), r"[\s\p{Z}]+", "") != "")
        counts.append(F.count_if(present).alias(f"_p{i}"))
        counts.append(F.count_if(present & F.col(f"`{helpers[raw]}`").isNotNull()).alias(f"_k{i}"))
    grouped = df.groupBy(source).agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    entries = [F.struct(F.lit(raw).alias("field"), F.col(f"_p{i}").alias("n_present"),
                        F.col(f"_k{i}").alias("n_parsed"))
               for i, raw in enumerate(fields)]
    return grouped.select(F.col(source), "n_rows", F.inline(F.array(*entries))).select(
        source, "field", "n_rows", "n_present", "n_parsed",
        F.try_divide(F.col("n_parsed").cast("double"), F.col("n_present")).alias("parsed_share"))


def map_quality_report(records: DataFrame, *map_columns: str) -> DataFrame:
    """Quality report of records whose columns live in maps (dynamic schemas).

    One row per key: how many records carry it and how many of those are null.
    """
    parts = [records.select(F.explode(F.col(m)).alias("column_name", "value"))
             .withColumn("value", F.col("value").cast("string")) for m in map_columns]
    exploded = parts[0]
    for part in parts[1:]:
        exploded = exploded.unionByName(part)
    return exploded.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(F.col("value").isNull()).alias("null_count"))


def approx_quantiles(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot group never gathers its rows in one place.
    """
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [0.5, 0.9], accuracy).alias("_q")).select(
        F.col(group).alias("category"), "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
