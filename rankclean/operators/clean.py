"""Strict and lenient cleaners over header-first ranking tables.

The cleaners are defined by export header (``佣金比例``, ``周销量`` ...). A table
whose columns carry other names passes ``headers``: a mapping from its column
names to the export headers they stand for (for ranking rows, see
``config.RANKING_HEADERS``). Each rule fires only for the columns present, and
every value rule is a native Spark SQL expression, so a cleaner is one
projection fused into the scan stage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankclean import config
from rankclean.functions import numbers
from rankclean.functions.text import ident


def _by_header(df: DataFrame, headers: dict[str, str] | None) -> dict[str, str]:
    """Export header -> column name, for the columns of ``df``."""
    headers = headers or {}
    return {headers.get(c, c): c for c in df.columns}


def strict_helpers(df: DataFrame, headers: dict[str, str] | None = None) -> dict[str, str]:
    """``<column>_filter`` -> SQL of its helper, in helper order, for fields present."""
    present = _by_header(df, headers)
    out: dict[str, str] = {}

    def add(header: str, rule) -> None:
        if header in present:
            column = present[header]
            out[column + config.HELPER_SUFFIX] = rule(ident(column))

    add(config.COMMISSION_FIELD, numbers.commission_fraction)
    for header in config.RANGE_FIELDS:
        add(header, numbers.range_lower_bound)
    for header in config.AMOUNT_FIELDS:
        add(header, numbers.exact_amount)
    for header in config.RATE_FIELDS:
        add(header, numbers.rate_lower_bound)
    return out


def clean_strict(df: DataFrame, headers: dict[str, str] | None = None) -> DataFrame:
    """Keep every column and append the strict ``_filter`` helper columns.

    Helpers, in order: commission as a fraction; the lower bound of each range
    field; exact amounts; conversion-rate lower bounds as fractions.
    """
    helpers = strict_helpers(df, headers)
    return df.withColumns({name: F.expr(sql) for name, sql in helpers.items()})


def drop_helpers(df: DataFrame) -> DataFrame:
    """Remove every ``*_filter`` helper column (before a spreadsheet export)."""
    return df.drop(*[c for c in df.columns if c.endswith(config.HELPER_SUFFIX)])


def range_columns(df: DataFrame, headers: dict[str, str] | None = None) -> list[str]:
    """Columns, in table order, whose export header names a sales, revenue or rate field."""
    headers = headers or {}
    pattern = re.compile(config.LENIENT_RANGE_PATTERN)
    return [c for c in df.columns if pattern.search(headers.get(c, c))]


def parsed_ranges(df: DataFrame, headers: dict[str, str] | None = None,
                  legacy_rates: bool = False) -> dict[str, str]:
    """Column -> SQL of its lenient ``struct(min, max, avg)``, for sales, revenue and rates."""
    headers = headers or {}
    out: dict[str, str] = {}
    for column in range_columns(df, headers):
        if config.LENIENT_RATE_MARKER in headers.get(column, column):
            out[column] = numbers.rate_range(ident(column), legacy_rates)
        else:
            out[column] = numbers.range_lenient(ident(column))
    return out


def _expanded(parsed: dict[str, str]) -> list:
    """min/max/avg columns of staged range structs ``_r<i>``."""
    return [F.col(f"_r{i}").getField(part).alias(f"{column}_{part}")
            for i, column in enumerate(parsed) for part in ("min", "max", "avg")]


def expand_ranges(df: DataFrame, keep: list[str], headers: dict[str, str] | None = None,
                  legacy_rates: bool = False) -> DataFrame:
    """``keep`` columns, then min/max/avg of every sales, revenue and rate column."""
    parsed = parsed_ranges(df, headers, legacy_rates)
    staged = df.select(*keep, *[F.expr(sql).alias(f"_r{i}") for i, sql in enumerate(parsed.values())])
    return staged.select(*keep, *_expanded(parsed))


def clean_lenient(df: DataFrame, keep: list[str] | None = None,
                  headers: dict[str, str] | None = None, legacy_rates: bool = False) -> DataFrame:
    """Lenient cleaner: descriptive columns, commission, expanded ranges, amounts.

    Emits ``keep`` (key columns), the six descriptive fields present, the
    commission as a unit number, the min/max/avg expansion of every sales,
    revenue and rate column, and the two exact amounts cast with no clean-up.
    Every other column is dropped.
    """
    present = _by_header(df, headers)
    head = [F.col(c) for c in (keep or [])]
    head += [F.col(present[h]) for h in config.LENIENT_TEXT_FIELDS if h in present]
    if config.COMMISSION_FIELD in present:
        column = present[config.COMMISSION_FIELD]
        head.append(F.expr(numbers.lenient_commission(ident(column))).alias(column))
    tail = []
    for header in config.AMOUNT_FIELDS:
        if header in present:
            column = present[header]
            tail.append(F.expr(numbers.coerce_numeric(ident(column))).alias(column))
    parsed = parsed_ranges(df, headers, legacy_rates)
    staged = df.select(*head, *[F.expr(sql).alias(f"_r{i}") for i, sql in enumerate(parsed.values())],
                       *[c.alias(f"_t{i}") for i, c in enumerate(tail)])
    names = [f.name for f in staged.schema.fields if not f.name.startswith(("_r", "_t"))]
    tail_names = [c for c in staged.columns if c.startswith("_t")]
    amounts = [present[h] for h in config.AMOUNT_FIELDS if h in present]
    return staged.select(*names, *_expanded(parsed),
                         *[F.col(t).alias(a) for t, a in zip(tail_names, amounts)])


def helper_filter(cleaned: DataFrame, sales_helper: str, commission_helper: str,
                  min_weekly: float = 50000.0, min_commission: float = 0.1) -> DataFrame:
    """Rows whose weekly sales and commission helpers reach the thresholds (null fails)."""
    return cleaned.where((F.col(sales_helper) >= min_weekly) & (F.col(commission_helper) >= min_commission))


def long_values(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per (key, field) with the raw value: the shape of per-field reports."""
    return df.select(key, *fields).unpivot(key, fields, "field", "raw")


def parse_long(df: DataFrame, parser, parts=("min", "max", "avg")) -> DataFrame:
    """Apply a range parser to ``raw`` of a long table, giving min/max/avg columns."""
    staged = df.withColumn("_parsed", F.expr(parser("raw")))
    return staged.select(*df.columns, *[F.col("_parsed").getField(p).alias(p) for p in parts])
