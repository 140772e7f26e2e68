"""Jobs over header-first ranking rows (one row per data row of an export).

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the dataset's
Parquet tables, and returns a DataFrame; cleaning is one projection over the
scan, reports are single aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankclean import config
from rankclean.functions import numbers
from rankclean.functions.arrays import keep_where
from rankclean.operators import clean, profile
from rankclean.sources.files import read_table

KEY = "record_id"
SOURCE_FIELDS = list(config.RANKING_HEADERS)
RANGE_COLUMNS = [c for c, h in config.RANKING_HEADERS.items() if h in config.RANGE_FIELDS]
RATE_COLUMNS = [c for c, h in config.RANKING_HEADERS.items() if h in config.RATE_FIELDS]
AMOUNT_COLUMNS = [c for c, h in config.RANKING_HEADERS.items() if h in config.AMOUNT_FIELDS]
COMMISSION_COLUMN = next(c for c, h in config.RANKING_HEADERS.items() if h == config.COMMISSION_FIELD)
WEEKLY_SALES_COLUMN = next(c for c, h in config.RANKING_HEADERS.items() if h == "周销量")
CATEGORY_COLUMN = next(c for c, h in config.RANKING_HEADERS.items() if h == "商品分类")


def ranking_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ranking_rows")


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key plus the 22 export fields, in export order."""
    return ranking_rows(spark, base_dir).select(KEY, *SOURCE_FIELDS)


def strict_table(df: DataFrame) -> DataFrame:
    return clean.clean_strict(df, config.RANKING_HEADERS)


def lenient_table(df: DataFrame, keep: list[str], legacy_rates: bool = False) -> DataFrame:
    return clean.clean_lenient(df, keep=keep, headers=config.RANKING_HEADERS, legacy_rates=legacy_rates)


# ------------------------------------------------------------------ cleaners

def clean_strict_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ranking row with its raw columns and the 16 strict helpers."""
    return strict_table(_source(spark, base_dir))


def drop_helper_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strictly cleaned rows without their ``_filter`` helpers."""
    return clean.drop_helpers(clean_strict_rows(spark, base_dir))


def expand_range_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient min/max/avg of every sales, revenue and conversion-rate column."""
    return clean.expand_ranges(_source(spark, base_dir), keep=[KEY], headers=config.RANKING_HEADERS)


def clean_lenient_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lenient cleaner over every ranking row."""
    return lenient_table(_source(spark, base_dir), keep=[KEY])


def lenient_with_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient rows with the source export they came from."""
    df = ranking_rows(spark, base_dir).select(config.SOURCE_COLUMN, KEY, *SOURCE_FIELDS)
    return lenient_table(df, keep=[config.SOURCE_COLUMN, KEY])


def union_cleaned_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient results of all exports concatenated, duplicates kept, no key.

    Every export's rows are cleaned by the same projection, so the union of
    per-export results is one pass over the whole table; a field an export
    lacks is null in its rows and stays null.
    """
    return clean_lenient_rows(spark, base_dir).drop(KEY)


def helper_filter_rows(spark: SparkSession, base_dir: str, min_weekly: float = 50000.0,
                       min_commission: float = 0.1) -> DataFrame:
    """Rows selling at least ``min_weekly`` a week with at least ``min_commission``."""
    sales = WEEKLY_SALES_COLUMN + config.HELPER_SUFFIX
    commission = COMMISSION_COLUMN + config.HELPER_SUFFIX
    cleaned = clean_strict_rows(spark, base_dir)
    return clean.helper_filter(cleaned, sales, commission, min_weekly, min_commission) \
        .select(KEY, "product", "shop", sales, commission)


# -------------------------------------------------------- per-field parsers

def _long(spark: SparkSession, base_dir: str, fields: list[str]) -> DataFrame:
    return clean.long_values(ranking_rows(spark, base_dir), KEY, fields)


def range_strict_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict min/max/avg of every range and rate field of every row."""
    return clean.parse_long(_long(spark, base_dir, RANGE_COLUMNS + RATE_COLUMNS), numbers.range_strict)


def range_lenient_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient min/max/avg of every range and rate field of every row."""
    return clean.parse_long(_long(spark, base_dir, RANGE_COLUMNS + RATE_COLUMNS), numbers.range_lenient)


def rate_range_rows(spark: SparkSession, base_dir: str, legacy_rates: bool = False) -> DataFrame:
    """Conversion rates as lenient fraction ranges."""
    parsed = clean.parse_long(_long(spark, base_dir, RATE_COLUMNS),
                              lambda raw: numbers.rate_range(raw, legacy_rates))
    return parsed.drop("raw")


def unit_number_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null commission and range value read as one lenient token."""
    long = _long(spark, base_dir, [COMMISSION_COLUMN] + RANGE_COLUMNS).where(F.col("raw").isNotNull())
    return long.withColumn("number", F.expr(numbers.unit_number("raw")))


def commission_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict commission fraction of every row."""
    return ranking_rows(spark, base_dir).select(
        KEY, F.col(COMMISSION_COLUMN).alias("raw"),
        F.expr(numbers.commission_fraction(f"`{COMMISSION_COLUMN}`")).alias("commission"))


def _helpers_of(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    cleaned = clean_strict_rows(spark, base_dir)
    return cleaned.select(KEY, *[c + config.HELPER_SUFFIX for c in columns])


def range_lower_bound_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _helpers_of(spark, base_dir, RANGE_COLUMNS)


def exact_amount_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _helpers_of(spark, base_dir, AMOUNT_COLUMNS)


def rate_lower_bound_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _helpers_of(spark, base_dir, RATE_COLUMNS)


def coerce_numeric_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two exact amounts cast with no clean-up."""
    return ranking_rows(spark, base_dir).select(
        KEY, *[F.expr(numbers.coerce_numeric(f"`{c}`")).alias(c) for c in AMOUNT_COLUMNS])


def strict_lenient_diff_rows(spark: SparkSession, base_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Range values on which the strict and lenient parsers disagree on the minimum."""
    long = _long(spark, base_dir, RANGE_COLUMNS).select(
        KEY, "field", "raw",
        F.expr(numbers.range_lower_bound("raw")).alias("strict_min"),
        F.expr(f"({numbers.range_lenient('raw')}).min").alias("lenient_min"))
    s, lenient = F.col("strict_min"), F.col("lenient_min")
    differ = (s.isNull() != lenient.isNull()) | (
        s.isNotNull() & lenient.isNotNull()
        & (F.abs(s - lenient) > F.lit(tolerance) * F.greatest(F.abs(s), F.abs(lenient))))
    return keep_where(long, differ)         # a plain filter would parse every value several times


# ------------------------------------------------------------------ reports

def quality_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column quality report of the strictly cleaned table."""
    return profile.quality_report(clean_strict_rows(spark, base_dir))


def quality_summary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the leniently cleaned table."""
    return profile.quality_summary(clean_lenient_rows(spark, base_dir))


def null_distribution_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_distribution(quality_report_rows(spark, base_dir))


def type_distribution_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.type_distribution(quality_report_rows(spark, base_dir))


def quality_by_file_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of every cleaned column per source export."""
    df = ranking_rows(spark, base_dir).select(config.SOURCE_COLUMN, KEY, *SOURCE_FIELDS)
    return profile.quality_by_file(strict_table(df), config.SOURCE_COLUMN, key=KEY)


def helper_coverage_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of non-blank values per export and helper field that the strict rules parse.

    A low share points at an export layout or value format the number rules do
    not cover yet.
    """
    df = ranking_rows(spark, base_dir).select(config.SOURCE_COLUMN, *SOURCE_FIELDS)
    helpers = {name[: -len(config.HELPER_SUFFIX)]: name for name in clean.strict_helpers(df, config.RANKING_HEADERS)}
    return profile.helper_coverage(strict_table(df), config.SOURCE_COLUMN, helpers)


def weekly_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and p90 of weekly-sales lower bounds per category."""
    cleaned = clean_strict_rows(spark, base_dir)
    return profile.approx_quantiles(cleaned, CATEGORY_COLUMN, WEEKLY_SALES_COLUMN + config.HELPER_SUFFIX)
