"""End-to-end jobs that write outputs: cleaning runs, batches, bundles, sinks.

Outputs go under a fresh run folder inside the cluster's shared folder
(``spark.checkpoint.dir``) unless a target is given; each job returns what it
wrote, read back, so the result is what a downstream reader would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankclean import config
from rankclean.operators import canonical, clean, extract, profile, recover
from rankclean.plans import deliver, exports, ranking
from rankclean.session import new_run_dir
from rankclean.sinks import writers
from rankclean.sinks.named_outputs import NamedOutputs, write_per_source
from rankclean.sources.files import base_name, file_inventory, glob_to_regex, read_table


# ----------------------------------------------------------- export files

def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in the run folder and read it back.

    Jobs with several outputs read the analysed files from this table, so
    table recovery runs once, and a lost executor re-reads the table instead of
    re-running the recovery.
    """
    writers.write_parquet(df, path)
    return spark.read.parquet(path)


def clean_exports_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every export into its main table, write Parquet and its quality report.

    Writes ``<out>/records`` (the cleaned rows) and ``<out>/quality`` (per-field
    null counts of the written rows); returns the records read back.
    """
    out = out_dir or new_run_dir(spark, "clean_exports")
    records = exports.clean_exports(spark, base_dir)
    writers.write_parquet(records, f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    writers.write_parquet(profile.map_quality_report(written, "fields", "helpers"), f"{out}/quality")
    return written


def batch_clean_exports(spark: SparkSession, base_dir: str, pattern: str = "*.csv",
                        out_dir: str | None = None) -> DataFrame:
    """Clean the exports matching ``pattern``, one output per file, failures recorded.

    A file that fails is recorded in the returned manifest and writes nothing;
    it never stops the others. Ok files write their cleaned rows to
    ``<out>/files/<path of the file>/<stem>_cleaned.parquet``; the batch totals go to ``<out>/summary``.
    """
    out = out_dir or new_run_dir(spark, "batch_clean_exports")
    files = exports.export_files(spark, base_dir)
    file_inventory(files, pattern)
    analysed = exports.analysed_files(spark, files.where(base_name(F.col("path")).rlike(glob_to_regex(pattern))))
    deliver.write_tables(analysed, exports.field_renames(spark, base_dir), NamedOutputs(spark, f"{out}/files"))
    writers.write_parquet(exports.batch_summary_of(analysed), f"{out}/summary")
    writers.write_parquet(extract.manifest(analysed), f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def web_export_bundle(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Helper-free BOM CSVs of every ok export, one entry per file, gzip-compressed.

    Each entry ``<stem>_cleaned.csv`` holds the file's own columns (renamed),
    header first. Returns one row per entry with its row and column counts;
    the batch totals are written beside the bundle.
    """
    out = out_dir or new_run_dir(spark, "web_export_bundle")
    analysed = _written(spark, extract.outcomes(exports.analysed(spark, base_dir)), f"{out}/analysed")
    renames = exports.field_renames(spark, base_dir)
    ok = analysed.where(F.col("main").isNotNull() & ~F.col("legacy") & F.col("readable"))
    # The id in the path keeps files apart whose paths are equal.
    apart = F.concat(writers.source_folder("path"), F.lit("/"), F.col("file_id").cast("string"), F.lit("/"), base_name(F.col("path")))
    deliver.write_tables(analysed.withColumn("path", apart), renames,
                         NamedOutputs(spark, f"{out}/bundle", "csv", bom=True, compression="gzip"), helpers=False)
    writers.write_parquet(exports.batch_summary_of(analysed), f"{out}/summary")
    entries = ok.select("file_id", writers.output_name("path", "csv").alias("entry_name"),
                        F.col("main.n_rows").alias("n_rows"), F.size("main.columns").cast("int").alias("n_columns"))
    writers.write_parquet(entries, f"{out}/entries")
    return spark.read.parquet(f"{out}/entries")


# ----------------------------------------------------------- ranking rows

def _strict(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking.clean_strict_rows(spark, base_dir)


def write_parquet_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      force: bool = False) -> DataFrame:
    """Strictly cleaned ranking rows as Parquet, read back."""
    path = (out_dir or new_run_dir(spark, "write_parquet")) + "/cleaned.parquet"
    writers.write_parquet(_strict(spark, base_dir), path, force)
    return spark.read.parquet(path)


def write_csv_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strictly cleaned ranking rows as CSV, read back with their original types."""
    df = _strict(spark, base_dir)
    path = (out_dir or new_run_dir(spark, "write_csv")) + "/cleaned.csv"
    writers.write_csv(df, path)
    return writers.read_csv(spark, path, df.schema)


def write_json_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strictly cleaned ranking rows as JSON Lines, read back."""
    df = _strict(spark, base_dir)
    path = (out_dir or new_run_dir(spark, "write_json")) + "/cleaned.json"
    writers.write_json(df, path)
    return spark.read.schema(df.schema).json(path)


def write_csv_bom_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Helper-free ranking rows as BOM CSV, read back with the mark removed."""
    df = ranking.drop_helper_rows(spark, base_dir)
    path = (out_dir or new_run_dir(spark, "write_csv_bom")) + "/cleaned.csv"
    writers.write_csv_bom(df, path)
    return writers.read_csv_bom(spark, path, df.schema)


def write_per_source_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         bundle: bool = True) -> DataFrame:
    """One Parquet output per source export; optionally a gzip bundle of BOM CSVs."""
    out = out_dir or new_run_dir(spark, "write_per_source")
    df = ranking.ranking_rows(spark, base_dir).select(config.SOURCE_COLUMN, ranking.KEY, *ranking.SOURCE_FIELDS)
    cleaned = ranking.strict_table(df)
    written = write_per_source(cleaned, f"{out}/parquet", config.SOURCE_COLUMN, "parquet")
    if bundle:
        write_per_source(clean.drop_helpers(cleaned), f"{out}/bundle", config.SOURCE_COLUMN, "csv", bom=True,
                         compression="gzip")
    return written.select(F.col("source").alias(config.SOURCE_COLUMN), "output_path", "n_rows")


def lenient_clean_upload(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lenient cleaning of every ranking export: one CSV per source plus the merged table."""
    out = out_dir or new_run_dir(spark, "lenient_clean_upload")
    cleaned = ranking.lenient_with_source(spark, base_dir)
    rows = _written(spark, cleaned, f"{out}/rows")
    write_per_source(rows, f"{out}/per_source", config.SOURCE_COLUMN, "csv")
    writers.write_parquet(rows.drop(config.SOURCE_COLUMN, ranking.KEY), f"{out}/merged")
    return rows


# --------------------------------------------------------- product crawls

def _rules(spark: SparkSession, base_dir: str) -> list[canonical.FieldRule]:
    return canonical.load_field_rules(read_table(spark, base_dir, "field_rules"))


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_snapshots")


def ordered_canonical(df: DataFrame, rules: list[canonical.FieldRule], extra: list[str] = ()) -> DataFrame:
    """Canonical columns in configuration order, then any others, then ``extra``."""
    names = [r.canonical_name for r in rules if r.canonical_name in df.columns]
    rest = [c for c in df.columns if c not in names and c not in extra]
    return df.select(*names, *rest, *extra)


def rename_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    return ordered_canonical(canonical.rename_fields(_snapshots(spark, base_dir), rules), rules)


def cast_declared_types(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    renamed = canonical.rename_fields(_snapshots(spark, base_dir), rules)
    return ordered_canonical(canonical.cast_declared_types(renamed, rules), rules)


def recover_product_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crawled products with every value read in whatever known format it came."""
    rules = _rules(spark, base_dir)
    return ordered_canonical(recover.recover_values(_snapshots(spark, base_dir), rules), rules)


def check_required_fields(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part the renamed product rows into valid ones and a quarantine with each row's violations.

    Writes ``<out>/valid`` and ``<out>/quarantine``; returns the rows of both with their violations.
    """
    out = out_dir or new_run_dir(spark, "check_required_fields")
    rules = _rules(spark, base_dir)
    renamed = canonical.rename_fields(_snapshots(spark, base_dir), rules)
    rows = ordered_canonical(canonical.check_required_fields(renamed, rules), rules, ["violations"])
    writers.write_parquet(rows.where(F.size("violations") == 0).drop("violations"), f"{out}/valid")
    writers.write_parquet(rows.where(F.size("violations") > 0), f"{out}/quarantine")
    none = F.array().cast(rows.schema["violations"].dataType)
    return spark.read.parquet(f"{out}/valid").withColumn("violations", none).unionByName(
        spark.read.parquet(f"{out}/quarantine"))


def declared_type_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = _rules(spark, base_dir)
    renamed = canonical.rename_fields(_snapshots(spark, base_dir), rules)
    return canonical.declared_type_failures(renamed, rules)


def canonical_products(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated canonical table: valid typed rows, quarantine with violations, report.

    Writes ``<out>/canonical``, ``<out>/quarantine`` (typed rows with their
    violations) and ``<out>/quality``; returns the canonical table read back.
    """
    out = out_dir or new_run_dir(spark, "canonical_products")
    rules = _rules(spark, base_dir)
    rows = ordered_canonical(canonical.canonical_rows(_snapshots(spark, base_dir), rules), rules, ["violations"])
    valid = rows.where(F.size("violations") == 0).drop("violations")
    writers.write_parquet(valid, f"{out}/canonical")
    writers.write_parquet(rows.where(F.size("violations") > 0), f"{out}/quarantine")
    result = spark.read.parquet(f"{out}/canonical")
    writers.write_parquet(profile.quality_report(result), f"{out}/quality")
    return result


def upsert_current_products(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                            batch_id: str | None = None) -> DataFrame:
    """Merge the snapshot table, as one batch of new crawls, into the current-product table in ``table_dir``.

    Without a ``batch_id`` the batch is known by its content: the same rows
    merged again change nothing, and other rows in the same folder are merged.
    Where two batches may hold the same rows and both count, give each an id of its own.
    """
    rules = _rules(spark, base_dir)
    rows = canonical.canonical_rows(_snapshots(spark, base_dir), rules)
    table = canonical.CurrentTable(spark, table_dir or new_run_dir(spark, "current_products"))
    updates = canonical.upsert_input(rows)
    return table.merge(updates, batch_id or canonical.content_id(updates))


# ------------------------------------------------------------ rule engine

DEFAULT_RULES = [
    ("price_non_negative", "price", "price >= 0"),
    ("current_price_non_negative", "current_price", "current_price >= 0"),
    ("original_price_covers_current", "original_price", "original_price >= current_price"),
    ("sales_non_negative", "sales_volume", "sales_volume >= 0"),
    ("inventory_non_negative", "inventory", "inventory >= 0"),
    ("rating_in_range", "rating", "rating BETWEEN 0 AND 5"),
    ("positive_rate_in_range", "positive_rate", "positive_rate BETWEEN 0 AND 100"),
    ("listed_before_crawl", "listing_date", "CAST(listing_date AS TIMESTAMP_NTZ) <= crawl_date"),
    ("stats_not_after_crawl", "stats_date", "CAST(stats_date AS TIMESTAMP_NTZ) <= crawl_date"),
]


def apply_rules(typed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule_violations``: names of rules whose check is false (null checks pass)."""
    checks = ", ".join(f"CASE WHEN NOT coalesce(({check}), true) THEN '{name}' END" for name, _, check in rules)
    return typed.withColumn("rule_violations", F.expr(f"array_compact(array({checks}))"))


def validation_rules(spark: SparkSession, base_dir: str,
                     rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Configurable row rules over typed canonical rows, reported per rule.

    One row per rule (required fields included): rows checked, violations,
    and the share of rows violating it.
    """
    rules = rules or DEFAULT_RULES
    field_rules = _rules(spark, base_dir)
    typed = canonical.canonical_rows(_snapshots(spark, base_dir), field_rules)
    checked = apply_rules(typed, rules)
    required = [r.canonical_name for r in field_rules if r.required]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(required):
        aggs.append(F.count_if(F.array_contains("violations", name)).alias(f"_q{i}"))
    for i, (name, _, _) in enumerate(rules):
        aggs.append(F.count_if(F.array_contains("rule_violations", name)).alias(f"_r{i}"))
    totals = checked.agg(*aggs)
    entries = [F.struct(F.lit(f"required_{n}").alias("rule"), F.lit(n).alias("field"),
                        F.col(f"_q{i}").alias("n_violations")) for i, n in enumerate(required)]
    entries += [F.struct(F.lit(name).alias("rule"), F.lit(field).alias("field"),
                         F.col(f"_r{i}").alias("n_violations")) for i, (name, field, _) in enumerate(rules)]
    return totals.select(F.col("_rows").alias("n_rows"), F.inline(F.array(*entries))).select(
        "rule", "field", "n_rows", "n_violations",
        F.try_divide(F.col("n_violations").cast("double"), F.col("n_rows")).alias("violation_share"))

