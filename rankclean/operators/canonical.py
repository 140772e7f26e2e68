"""Canonical product table: rename crawled fields, cast declared types, validate.

The field configuration (a small fixed table of rules) is read once on the
driver, with a hard size bound, because renames and casts shape the plan's
schema. All row work is a single projection; the current-state merge is one
grouped aggregation with map-side partial aggregation, so a product or shop
holding a large share of all crawls is pre-reduced in every task.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankclean.functions.text import ident, lit, strip

DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BIGINT_RE = r"^[+-]?[0-9]+$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

TYPED = ("double", "bigint", "date", "timestamp_ntz")


@dataclass(frozen=True)
class FieldRule:
    source_name: str
    canonical_name: str
    data_type: str | None
    required: bool
    column_name: str


def load_field_rules(rules: DataFrame) -> list[FieldRule]:
    """The field configuration as a list, in table order; it has one row for each field, whatever the data."""
    rows = rules.select("source_name", "canonical_name", "data_type", "required", "column_name").collect()
    return [FieldRule(r.source_name, r.canonical_name, r.data_type, bool(r.required), r.column_name)
            for r in rows]


def header_renames(rules: list[FieldRule]) -> dict[str, str]:
    """Export header -> canonical name."""
    return {r.source_name: r.canonical_name for r in rules}


def rename_fields(df: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Rename columns whose exact name is a rule's crawler column; others keep their name."""
    mapping = {r.column_name: r.canonical_name for r in rules if r.column_name in df.columns}
    return df.withColumnsRenamed(mapping)


def cast_sql(column: str, data_type: str | None) -> str:
    """Declared-type cast of a stripped string; anything that does not fit is null."""
    s = strip(ident(column))
    if data_type == "double":
        return f"CASE WHEN {s} RLIKE {lit(DOUBLE_RE)} THEN try_cast({s} AS DOUBLE) END"
    if data_type == "bigint":
        return f"CASE WHEN {s} RLIKE {lit(BIGINT_RE)} THEN try_cast({s} AS BIGINT) END"
    if data_type == "date":
        return f"CASE WHEN {s} RLIKE {lit(DATE_RE)} THEN try_cast({s} AS DATE) END"
    if data_type == "timestamp_ntz":
        return f"CASE WHEN {s} RLIKE {lit(TIMESTAMP_RE)} THEN try_cast({s} AS TIMESTAMP_NTZ) END"
    return s


def cast_declared_types(renamed: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Cast canonical fields to their declared types; untyped fields are stripped strings."""
    types = {r.canonical_name: r.data_type for r in rules}
    return renamed.select(*[F.expr(cast_sql(c, types[c])).alias(c) if c in types else F.col(ident(c))
                            for c in renamed.columns])


def violations_sql(columns: list[str], rules: list[FieldRule]) -> str:
    """Required canonical fields that are absent, null or blank, in rule order."""
    checks = []
    for r in rules:
        if not r.required:
            continue
        name = lit(r.canonical_name)
        if r.canonical_name in columns:
            c = ident(r.canonical_name)
            checks.append(f"CASE WHEN {c} IS NULL OR {strip(c)} = '' THEN {name} END")
        else:
            checks.append(name)
    if not checks:
        return "CAST(array() AS array<string>)"
    return f"array_compact(array({', '.join(checks)}))"


def check_required_fields(renamed: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Every renamed row plus ``violations`` (empty array when the row is valid)."""
    return renamed.withColumn("violations", F.expr(violations_sql(renamed.columns, rules)))


def canonical_rows(snapshots: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Typed canonical rows with their required-field violations (checked on strings)."""
    renamed = rename_fields(snapshots, rules)
    checked = check_required_fields(renamed, rules)
    types = {r.canonical_name: r.data_type for r in rules}
    casts = [F.expr(cast_sql(c, types[c])).alias(c) if c in types else F.col(ident(c))
             for c in renamed.columns]
    return checked.select(*casts, "violations")


def declared_type_failures(renamed: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Per typed field: non-blank values, and how many of them fail their type."""
    typed = [r for r in rules if r.data_type in TYPED and r.canonical_name in renamed.columns]
    aggs = []
    for i, r in enumerate(typed):
        c = ident(r.canonical_name)
        present = f"({c} IS NOT NULL AND {strip(c)} != '')"
        aggs.append(F.expr(f"count_if({present})").alias(f"_v{i}"))
        aggs.append(F.expr(f"count_if({present} AND ({cast_sql(r.canonical_name, r.data_type)}) IS NULL)")
                    .alias(f"_f{i}"))
    counts = renamed.agg(*aggs)
    entries = [F.struct(F.lit(r.canonical_name).alias("field"), F.lit(r.data_type).alias("data_type"),
                        F.col(f"_v{i}").alias("n_values"), F.col(f"_f{i}").alias("n_failed"))
               for i, r in enumerate(typed)]
    return counts.select(F.inline(F.array(*entries)))


# ----------------------------------------------------------- current state

STATE_FIELDS = ["crawl_date", "update_date", "price", "sales_volume", "product_title", "shop_id"]


def latest_state(valid: DataFrame) -> DataFrame:
    """Per product: the latest valid crawl and the number of crawls seen.

    Order: latest crawl_date, then latest update_date (null lowest), then the
    largest price, sales_volume, product_title. ``max`` over a struct compares
    field by field with nulls lowest, is associative and commutative, and
    aggregates partially before the shuffle — so merging any split of the
    input in any order gives the same table.
    """
    return valid.groupBy("product_id").agg(
        F.max(F.struct(*STATE_FIELDS)).alias("best"), F.count(F.lit(1)).alias("n_snapshots"))


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine partial states (``product_id, best, n_snapshots``) of disjoint inputs."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("product_id").agg(F.max("best").alias("best"),
                                           F.sum("n_snapshots").alias("n_snapshots"))


def current_view(state: DataFrame) -> DataFrame:
    return state.select("product_id", "best.product_title", "best.price", "best.sales_volume",
                        "best.shop_id", "best.crawl_date", F.col("n_snapshots").cast("bigint"))


def upsert_input(canonical: DataFrame) -> DataFrame:
    """Valid typed rows that can enter the current table."""
    return canonical.where((F.size("violations") == 0) & F.col("crawl_date").isNotNull()
                           & F.col("product_id").isNotNull())


def content_id(rows: DataFrame) -> str:
    """A name for a table's content that does not depend on the order of its rows."""
    used = ["product_id", *STATE_FIELDS]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *used).cast("decimal(20,0)")) for seed in (1, 2)]
    return "-".join(str(x) for x in rows.agg(F.count("*"), *hashes).first())


class CurrentTable:
    """A current-state table kept as committed versions under one folder.

    Each merge writes a new version folder holding the state and the ids of all
    batches merged so far, then a commit marker. Readers take the newest
    committed version, so a merge stopped midway leaves the previous version in
    force, and merging a batch id already recorded changes nothing.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), self.MARKER)):
                found.append(int(name[1:]))
        return sorted(found)

    def _dir(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def state(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(self._dir(versions[-1]) + "/state")

    def batches(self) -> DataFrame:
        """Ids of every merged batch, read from the latest version (empty before the first)."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], "batch_id string")
        return self.spark.read.parquet(self._dir(versions[-1]) + "/batches")

    def merged(self, batch_id: str) -> bool:
        """Whether ``batch_id`` is already merged: one keyed lookup, nothing collected."""
        return not self.batches().where(F.col("batch_id") == F.lit(batch_id)).isEmpty()

    def merge(self, updates: DataFrame, batch_id: str) -> DataFrame:
        """Merge one batch of valid typed rows; a batch already merged is skipped."""
        if self.merged(batch_id):
            return current_view(self.state())
        partial = latest_state(updates)
        previous = self.state()
        merged = partial if previous is None else merge_states(previous, partial)
        version = (self._versions() or [0])[-1] + 1
        target = self._dir(version)
        merged.write.mode("overwrite").parquet(target + "/state")
        self.batches().unionByName(self.spark.createDataFrame([(batch_id,)], "batch_id string")) \
            .write.mode("overwrite").parquet(target + "/batches")
        self.spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite") \
            .text(os.path.join(target, self.MARKER))
        return current_view(self.spark.read.parquet(target + "/state"))
