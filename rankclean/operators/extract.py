"""From export files to recovered tables, the main table and cleaned records.

``analyse_exports`` turns the table of export files into one row per file that
carries everything recovered from it: charset, lines, delimiter, sheet grids
with their header analysis, the recovered tables (grid tables, or title
sections as a fallback) and the chosen main table. It is a single narrow
projection: no shuffle, no driver round trip, Python only for workbooks and
non-UTF-8 bytes. Every export query is a projection or ``explode`` of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankclean import config
from rankclean.functions import numbers
from rankclean.functions.arrays import keep_where, spread, unnest
from rankclean.functions.text import contains_any, let, lit, reset_vars, var
from rankclean.operators import layout
from rankclean.operators.fallback import title_sections
from rankclean.sources.files import is_legacy_workbook, read_in_turn, with_decoded, with_kind
from rankclean.sources.text_grid import delimiter_choice, grid_rows, kept_lines
from rankclean.sources.workbook_xml import workbook_json

SHEETS_SCHEMA = "array<struct<sheet_no:int,sheet:string,width:int,rows:array<array<string>>>>"
TEXT_SHEET_NAME = "main"


@F.pandas_udf(T.StringType())
def _workbook_grid_json(contents: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Sheets of each workbook as JSON (null when unreadable); nulls pass through."""
    for texts in read_in_turn(contents, workbook_json):
        yield pd.Series(texts, dtype=object)


def _with_sheets(files: DataFrame) -> DataFrame:
    """Add ``sheets`` (grids of every non-empty sheet) and reading status per file."""
    df = with_kind(files).withColumn(
        "legacy", (F.col("kind") == "excel") & is_legacy_workbook(F.col("path")))
    df = with_decoded(df, F.when(F.col("kind") == "text", F.col("content")))
    df = df.withColumn("_book_json", _workbook_grid_json(
        F.when((F.col("kind") == "excel") & ~F.col("legacy"), F.col("content"))))
    df = df.withColumn("lines", F.expr(f"CASE WHEN kind = 'text' THEN {kept_lines('text')} END"))
    df = df.withColumn("split", F.expr(f"CASE WHEN size(lines) > 0 THEN {delimiter_choice('lines')} END"))
    df = df.withColumn("grid", F.expr(f"CASE WHEN split.found THEN {grid_rows('lines', 'split.delimiter')} END"))
    sheets = (f"CASE WHEN kind = 'excel' THEN coalesce(from_json(_book_json, {lit(SHEETS_SCHEMA)}), "
              f"CAST(array() AS {SHEETS_SCHEMA})) "
              f"WHEN grid IS NOT NULL THEN array(named_struct('sheet_no', 0, 'sheet', {lit(TEXT_SHEET_NAME)}, "
              f"'width', grid.width, 'rows', grid.rows)) "
              f"ELSE CAST(array() AS {SHEETS_SCHEMA}) END")
    return df.withColumn("readable", F.expr("kind = 'text' OR (NOT legacy AND _book_json IS NOT NULL)")) \
        .withColumn("sheets", F.expr(sheets)).drop("_book_json", "content")


def main_table(tables: str) -> str:
    """The main table among the non-empty tables of a file, or null.

    A known report name wins in priority order; else the first table whose
    name holds 销量, 商品, 榜 or 库; else the first table. When several tables
    share the chosen name, the last of them is the main table.
    """
    t = var("t")
    filled = f"filter({tables}, {t} -> {t}.n_rows > 0)"

    def choose(ne: str) -> str:
        x, y, z = var("x"), var("y"), var("z")
        known = " ".join(f"WHEN exists({ne}, {x} -> {x}.table_name = {lit(n)}) THEN {lit(n)}"
                         for n in config.KNOWN_TABLE_NAMES)
        marked = (f"get(filter({ne}, {y} -> {contains_any(f'{y}.table_name', config.MAIN_TABLE_MARKERS)}), 0)"
                  f".table_name")
        name = f"(CASE {known} ELSE coalesce({marked}, get({ne}, 0).table_name) END)"
        return let(name, lambda chosen: (
            f"get(reverse(filter({ne}, {z} -> {z}.table_name = {chosen})), 0)"))

    return let(filled, choose)


def analyse_exports(files: DataFrame, keep_title_rows: bool = False) -> DataFrame:
    """One row per export file with its recovered tables and main table.

    Output columns include ``file_id, path, modified, length, kind, legacy,
    readable, charset, lossy, lines, split, grid, sheets`` (analysed),
    ``grid_tables``, ``used_fallback``, ``tables`` and ``main``.
    """
    reset_vars()
    s, t = var("s"), var("s")
    df = _with_sheets(spread(files, "file_id"))
    df = df.withColumn("sheets", F.expr(f"transform(sheets, {s} -> {layout.analyse_sheet(s, keep_title_rows)})"))
    df = df.withColumn("grid_tables", F.expr(f"flatten(transform(sheets, {t} -> {t}.tables))"))
    df = df.withColumn("used_fallback", F.expr("kind = 'text' AND size(grid_tables) = 0"))
    fallback = title_sections("coalesce(salvaged_text, text)")
    df = df.withColumn("tables", F.expr(f"CASE WHEN used_fallback THEN {fallback} ELSE grid_tables END"))
    return df.withColumn("main", F.expr(main_table("tables")))


def outcomes(analysed: DataFrame) -> DataFrame:
    """What :func:`clean_records` and :func:`manifest` read of analysed files: main tables and status, no text or grids."""
    return analysed.select("file_id", "path", "length", "modified", "kind", "legacy", "readable", "lossy", "main")


# ------------------------------------------------------------ cleaning

def rename_map(renames: dict[str, str]) -> str:
    if not renames:
        return "CAST(map() AS map<string,string>)"
    return "map(" + ", ".join(f"{lit(k)}, {lit(v)}" for k, v in renames.items()) + ")"


def renamed_columns(columns: str, renames: dict[str, str]) -> str:
    """Exact-name renames; a target that already names a column is not applied."""
    c = var("c")
    target = f"try_element_at({rename_map(renames)}, {c})"
    return (f"transform({columns}, {c} -> CASE WHEN {target} IS NOT NULL AND NOT array_contains({columns}, {target}) "
            f"THEN {target} ELSE {c} END)")


def _helper_specs() -> list[tuple[str, callable]]:
    specs = [(config.COMMISSION_FIELD, numbers.commission_fraction)]
    specs += [(f, numbers.range_lower_bound) for f in config.RANGE_FIELDS]
    specs += [(f, numbers.exact_amount) for f in config.AMOUNT_FIELDS]
    specs += [(f, numbers.rate_lower_bound) for f in config.RATE_FIELDS]
    return specs


def cell_of(columns: str, cells: str, header: str) -> str:
    """The cell of a row under ``header``, found by its position; null if the table lacks it."""
    return f"get({cells}, CAST(array_position({columns}, {lit(header)}) AS INT) - 1)"


def helper_places(columns: str) -> str:
    """Where the table has each helper field, in helper order: its column counted from 1, or 0."""
    return "array(" + ", ".join(f"CAST(array_position({columns}, {lit(h)}) AS INT)" for h, _ in _helper_specs()) + ")"


def helper_map(places: str, cells: str) -> str:
    """``<header>_filter`` -> strict helper value, for the helper fields present.

    ``places`` are those of :func:`helper_places`, best found once for all rows of a table.
    """
    entries = []
    for number, (header, parse) in enumerate(_helper_specs()):
        value = let(f"get({cells}, {places}[{number}] - 1)", parse)
        entries.append(f"CASE WHEN {places}[{number}] > 0 THEN named_struct("
                       f"'key', {lit(header + config.HELPER_SUFFIX)}, 'value', {value}) END")
    e = var("e")
    return f"map_from_entries(filter(array({', '.join(entries)}), {e} -> {e} IS NOT NULL))"


def helper_names(columns: str) -> str:
    """Names of the helper columns a table with ``columns`` gets, in helper order."""
    entries = ", ".join(f"CASE WHEN array_contains({columns}, {lit(h)}) THEN {lit(h + config.HELPER_SUFFIX)} END"
                        for h, _ in _helper_specs())
    e = var("e")
    return f"filter(array({entries}), {e} -> {e} IS NOT NULL)"


def helper_pairs(columns: str, fields: str) -> str:
    """``struct(field, raw, cleaned)`` for each helper field present, in helper order."""
    entries = []
    for header, parse in _helper_specs():
        raw = f"try_element_at({fields}, {lit(header)})"
        entries.append(f"CASE WHEN array_contains({columns}, {lit(header)}) THEN named_struct("
                       f"'field', {lit(header)}, 'raw', {raw}, 'cleaned', {parse(raw)}) END")
    e = var("e")
    return f"filter(array({', '.join(entries)}), {e} -> {e} IS NOT NULL)"


def helper_count(columns: str) -> str:
    """Number of helper columns a table with ``columns`` gets."""
    return "(" + " + ".join(f"CAST(array_contains({columns}, {lit(h)}) AS INT)" for h, _ in _helper_specs()) + ")"


def clean_records(analysed: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rows of every file's main table, strictly cleaned and renamed.

    ``fields`` maps each column (after renaming) to its raw string, ``''`` kept;
    ``helpers`` maps ``<header>_filter`` to its double for the helper fields the
    table has.
    """
    # Names are worked out once for each table, below the explode, so a row carries its own cells and the names only.
    tables = keep_where(analysed, F.col("main").isNotNull()).select(
        "file_id", "path", F.col("main.table_name").alias("table_name"), F.expr(helper_places("main.columns")).alias("places"),
        F.expr(renamed_columns("main.columns", renames)).alias("renamed"), F.col("main.data").alias("data"))
    rows = unnest(tables, "data", "row", ["file_id", "path", "table_name", "places", "renamed"])
    return rows.select(
        "file_id", "path", "table_name", F.col("row.row_no").alias("row_no"),
        F.expr("map_from_arrays(renamed, row.cells)").alias("fields"),
        F.expr(helper_map("places", "row.cells")).alias("helpers"))


def is_clean() -> Column:
    """True for analysed files that have a main table."""
    return F.col("main").isNotNull() & F.col("readable") & ~F.col("legacy")


def manifest(analysed: DataFrame, extra: list | tuple = ()) -> DataFrame:
    """Status of every file: ``ok`` or ``failed`` with the reason, result size."""
    error = (F.when(F.col("legacy"), F.lit(config.ERROR_UNSUPPORTED))
             .when(~F.col("readable"), F.lit(config.ERROR_UNREADABLE))
             .when(F.col("main").isNull(), F.lit(config.ERROR_NO_TABLE)))
    ok = error.isNull()
    n_columns = F.expr(f"size(main.columns) + {helper_count('main.columns')}")
    return analysed.select(
        "file_id", "path",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        error.alias("error"),
        F.when(ok, F.col("main.n_rows")).alias("n_rows"),
        F.when(ok, n_columns).cast("int").alias("n_columns"),
        F.when(F.col("kind") == "text", F.col("lossy")).alias("lossy"), *extra)
