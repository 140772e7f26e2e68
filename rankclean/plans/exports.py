"""Jobs over landed export files: scanning, table recovery, cleaning, reports.

Every job starts from :func:`rankclean.operators.extract.analyse_exports`, one
narrow projection that recovers all tables of every file inside its own row;
each job below is a projection or ``explode`` of that result. Jobs take
``(spark, base_dir)`` where ``base_dir`` holds the dataset's Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankclean import config
from rankclean.functions.arrays import keep_where, unnest
from rankclean.functions.text import let, lit, strip, var
from rankclean.operators import canonical, extract, layout, profile
from rankclean.session import new_run_dir
from rankclean.sinks.writers import write_parquet
from rankclean.sources import files as sources
from rankclean.sources import plain_csv
from rankclean.sources.files import read_table
from rankclean.sources.workbooks import workbook_rows


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_files")


def analysed(spark: SparkSession, base_dir: str, keep_title_rows: bool = False) -> DataFrame:
    return extract.analyse_exports(export_files(spark, base_dir), keep_title_rows)


def analysed_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Status and main table of every file, stored, for jobs that read them more than once."""
    path = f"{new_run_dir(spark, 'analysed')}/files"
    write_parquet(extract.outcomes(extract.analyse_exports(files)), path)
    return spark.read.parquet(path)


def field_renames(spark: SparkSession, base_dir: str) -> dict[str, str]:
    rules = canonical.load_field_rules(read_table(spark, base_dir, "field_rules"))
    return canonical.header_renames(rules)


# ------------------------------------------------------------------ sources

def file_inventory(spark: SparkSession, base_dir: str, pattern: str = "*.csv") -> DataFrame:
    """Export files whose base name matches ``pattern``; no match is an error."""
    return sources.file_inventory(export_files(spark, base_dir), pattern)


def file_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return sources.with_kind(export_files(spark, base_dir)).select("file_id", "path", "kind")


def decoded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return sources.decode_files(export_files(spark, base_dir))


def _text_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text files with their kept lines (lines only; no grid or tables)."""
    from rankclean.sources.text_grid import kept_lines
    files = sources.with_kind(export_files(spark, base_dir)).where(F.col("kind") == "text")
    return sources.with_decoded(files).withColumn("lines", F.expr(kept_lines("text")))


def scan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered, stripped, non-blank lines of every text export."""
    lines = unnest(_text_files(spark, base_dir), "lines", "line", ["file_id"], pos="line_no")
    return lines.select("file_id", F.col("line_no").cast("bigint"), "line")


def detect_delimiter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delimiter of every text export with lines, and whether it occurs at all."""
    from rankclean.sources.text_grid import delimiter_choice
    return keep_where(_text_files(spark, base_dir), F.size("lines") > 0).select(
        "file_id", F.expr(delimiter_choice("lines")).alias("d")).select("file_id", "d.delimiter", "d.found")


def split_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rectangular grid of stripped cells of every text export whose delimiter occurs."""
    a = keep_where(analysed(spark, base_dir), F.col("grid").isNotNull())
    rows = unnest(a, "grid.rows", "cells", ["file_id", F.col("grid.width").alias("width")], pos="row_no")
    return rows.select("file_id", F.col("row_no").cast("bigint"), "width", "cells")


def _sheets(a: DataFrame, *keep) -> DataFrame:
    """One row ``s`` per sheet of every analysed file."""
    return unnest(a, "sheets", "s", ["file_id", *keep])


def _sheet_rows(a: DataFrame, **per_row: str) -> DataFrame:
    """One row per present grid row of every sheet: ``file_id, sheet_no, sheet, row_no, cells``.

    ``per_row`` adds columns given as SQL over the sheet ``s`` and the row
    position ``i``. Rows are built inside the sheet's own projection, so no
    output row carries a copy of the whole sheet.
    """
    i = var("i")
    fields = "".join(f", {lit(name)}, {sql.replace('{i}', i)}" for name, sql in per_row.items())
    rows = (f"transform({layout.positions('s.rows')}, {i} -> named_struct("
            f"'row_no', CAST({i} AS BIGINT), 'cells', get(s.rows, {i}){fields}))")
    out = unnest(_sheets(a), F.expr(rows), "r", ["file_id", F.col("s.sheet_no").alias("sheet_no"),
                                                 F.col("s.sheet").alias("sheet")])
    return out.where(F.col("r.cells").isNotNull()).select("file_id", "sheet_no", "sheet", "r.*")


def scan_workbook_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every present row of every non-empty sheet of readable workbooks."""
    return workbook_rows(export_files(spark, base_dir))


def scan_workbook_tables(spark: SparkSession, base_dir: str, all_sheets: bool = False) -> DataFrame:
    """Workbooks read header-first: the first present row names the columns.

    Only the header rows are grouped and joined back, so a sheet's rows never
    meet in one place. Without ``all_sheets``, the first non-empty sheet of each workbook is read.
    """
    rows = workbook_rows(export_files(spark, base_dir))
    headers = rows.groupBy("file_id", "sheet_no").agg(F.min(F.struct("row_no", "cells")).alias("first"))
    if not all_sheets:
        headers = headers.groupBy("file_id").agg(F.min(F.struct("sheet_no", "first")).alias("s")).select("file_id", "s.*")
    names = headers.select("file_id", "sheet_no", F.col("first.row_no").alias("header_row"),
                           F.expr(layout.header_names("first.cells", "size(first.cells)")).alias("names"))
    later = rows.join(names, ["file_id", "sheet_no"]).where("row_no > header_row")
    cells = unnest(later, F.arrays_zip(F.col("names").alias("column_name"), F.col("cells").alias("value")),
                   "c", ["file_id", "sheet_no", "row_no"])
    return cells.select("file_id", "sheet_no", "row_no", "c.column_name", "c.value").where("value is not null")


def scan_plain_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-8 text exports read as ordinary quoted CSV with a header record.

    One row per (file, data record, column). Quoted fields may hold commas,
    doubled quotes and line breaks, and outer blanks are kept. A cell beyond the
    header's width has no column name. Blank lines count for nothing.
    """
    files = sources.with_decoded(sources.with_kind(export_files(spark, base_dir)).where(F.col("kind") == "text"))
    return plain_csv.csv_cells(keep_where(files, F.col("charset").isin("utf-8", "utf-8-bom")))


# -------------------------------------------------------------------- layout

def detect_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict header flag of every grid row."""
    rows = _sheet_rows(analysed(spark, base_dir), is_header="get(s.strict, {i})")
    return rows.select("file_id", "sheet_no", "row_no", "is_header")


def detect_headers_relaxed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header flag in force (relaxed test in sheets with no strict header)."""
    rows = _sheet_rows(analysed(spark, base_dir), is_header="get(s.flags, {i})", relaxed="s.relaxed")
    return rows.select("file_id", "sheet_no", "row_no", "is_header", "relaxed")


def segment_tables(spark: SparkSession, base_dir: str, keep_title_rows: bool = False) -> DataFrame:
    """Data rows of every header block, with their table and header row."""
    blocks = _blocks(analysed(spark, base_dir, keep_title_rows))
    return unnest(blocks, F.col("b.data_rows").cast("array<bigint>"), "row_no", [
        "file_id", "sheet_no", F.col("b.table_no").alias("table_no"), F.col("b.header_row").alias("header_row_no")]).select(
        "file_id", "sheet_no", "table_no", "row_no", "header_row_no")


def _blocks(a: DataFrame) -> DataFrame:
    return unnest(_sheets(a, "used_fallback"), "s.blocks", "b",
                  ["file_id", "used_fallback", F.col("s.sheet_no").alias("sheet_no")])


def promote_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique column names of every header row, by column position."""
    blocks = _blocks(analysed(spark, base_dir))
    return unnest(blocks, "b.columns", "column_name",
                  ["file_id", "sheet_no", F.col("b.table_no").alias("table_no")], pos="column_no")


def name_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name of every header block from a title line above it (empty blocks included)."""
    blocks = _blocks(analysed(spark, base_dir))
    return blocks.select("file_id", "sheet_no", F.col("b.table_no").alias("table_no"),
                         F.col("b.table_name").alias("table_name"), F.col("b.title_row").alias("title_row_no"))


def whole_sheet_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of sheets read as one table because every header block was empty."""
    sheets = _sheets(analysed(spark, base_dir)).where(F.col("s.whole_sheet") & (F.size("s.tables") > 0))
    t = sheets.select("file_id", F.col("s.sheet_no").alias("sheet_no"), F.col("s.tables")[0].alias("t"))
    return unnest(t, "t.data.row_no", "row_no", ["file_id", "sheet_no", F.col("t.table_name").alias("table_name"),
                                                  F.col("t.header_row").alias("header_row_no")])


def canonical_table_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recovered table title reduced to a known report name."""
    a = analysed(spark, base_dir)
    blocks = keep_where(_blocks(a), ~F.col("used_fallback")).select(
        "file_id", "sheet_no", F.col("b.table_no").alias("table_no"), F.col("b.table_name").alias("table_name"))
    sections = unnest(keep_where(a, F.col("used_fallback")), "tables", "t", ["file_id"]).select(
        "file_id", F.col("t.sheet_no").alias("sheet_no"), F.col("t.table_no").alias("table_no"),
        F.col("t.table_name").alias("table_name"))
    return blocks.unionByName(sections).withColumn(
        "canonical_name", F.expr(layout.canonical_table_name("table_name")))


def _cells(tables: DataFrame) -> DataFrame:
    """One row per (table, data row, column) cell of exploded tables ``t``.

    Each data row carries only its table's key fields and column names, never
    the table's other rows, so memory and bytes stay linear in the cells.
    """
    rows = unnest(tables, "t.data", "r", [
        "file_id", F.col("t.sheet_no").alias("sheet_no"), F.col("t.table_no").alias("table_no"),
        F.col("t.table_name").alias("table_name"), F.col("t.columns").alias("columns")])
    return unnest(rows, F.arrays_zip(F.col("columns").alias("name"), F.col("r.cells").alias("value")),
                  "c", ["file_id", "sheet_no", "table_no", "table_name", F.col("r.row_no").alias("row_no")],
                  pos="column_no")


def segment_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of title-led comma sections of text files with no grid table."""
    a = keep_where(analysed(spark, base_dir), F.col("used_fallback"))
    cells = _cells(unnest(a, "tables", "t", ["file_id"]))
    return cells.select("file_id", "table_no", "table_name", F.col("row_no").alias("line_no"), "column_no",
                        F.col("c.name").alias("column_name"), F.col("c.value").alias("value"))


def extract_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of every recovered table of every export file."""
    a = analysed(spark, base_dir)
    cells = _cells(unnest(a, "tables", "t", ["file_id"]))
    return cells.select("file_id", "sheet_no", "table_no", "table_name", "column_no",
                        F.col("c.name").alias("column_name"), "row_no", F.col("c.value").alias("value"))


def select_main_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main table of every file with any non-empty table."""
    a = keep_where(analysed(spark, base_dir), F.col("main").isNotNull())
    return a.select("file_id", F.col("main.sheet_no").alias("sheet_no"), F.col("main.table_no").alias("table_no"),
                    F.col("main.table_name").alias("table_name"), F.col("main.n_rows").alias("n_rows"))


# ------------------------------------------------------------------ cleaning

def clean_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main-table rows of every export, strictly cleaned and renamed."""
    return extract.clean_records(analysed(spark, base_dir), field_renames(spark, base_dir))


def batch_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, error and result size of every export file."""
    return extract.manifest(analysed(spark, base_dir))


def batch_summary_of(analysed_files: DataFrame) -> DataFrame:
    """Files succeeded and failed, rows cleaned, typical non-helper column count.

    One aggregation over the per-file manifest: no join back to the files.
    """
    width = F.expr(f"size(filter(main.columns, c -> NOT endswith(c, {lit(config.HELPER_SUFFIX)})))")
    ok = F.col("status") == "ok"
    per_file = extract.manifest(analysed_files, [width.alias("w")])
    return per_file.agg(
        F.count_if(ok).alias("files_ok"), F.count_if(~ok).alias("files_failed"),
        F.coalesce(F.sum(F.when(ok, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("total_rows"),
        F.bround(F.avg(F.when(ok, F.col("w"))), 0).cast("bigint").alias("mean_columns"))


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_summary_of(analysed(spark, base_dir))


def charset_delimiter_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and bytes per kind, charset and delimiter."""
    a = analysed(spark, base_dir)
    return a.groupBy(
        "kind", F.when(F.col("kind") == "text", F.col("charset")).alias("charset"),
        F.when(F.col("kind") == "text", F.col("split.delimiter")).alias("delimiter")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes"))


def table_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recovered table (empty ones included), plus one row per file with none."""
    a = analysed(spark, base_dir)
    t = a.select("file_id", "path", "length", F.size("tables").cast("int").alias("n_tables"),
                 F.explode_outer("tables").alias("t"))
    return t.select("file_id", "path", "length", "n_tables", F.col("t.sheet_no").alias("sheet_no"),
                    F.col("t.table_no").alias("table_no"), F.col("t.table_name").alias("table_name"),
                    F.col("t.n_rows").alias("n_rows"), F.size("t.columns").cast("int").alias("n_columns"),
                    F.when(F.col("t").isNotNull(), F.slice("t.columns", 1, 5)).alias("first_columns"))


def _shorten(value: str, limit: int = 20, keep: int = 17) -> str:
    """Text longer than ``limit`` code points becomes its first ``keep`` plus ``...``."""
    return (f"CASE WHEN char_length({value}) > {limit} THEN concat(substring({value}, 1, {keep}), '...') "
            f"ELSE {value} END")


def number_text(value: str) -> str:
    """A double in shortest decimal form: no exponent, and integral values without a point."""
    text = f"CAST({value} AS STRING)"
    plain = f"regexp_replace(format_number(try_cast({text} AS DECIMAL(38,18)), '0.##################'), '[.]$', '')"
    return (f"CASE WHEN {value} = floor({value}) AND abs({value}) < 1e15 THEN CAST(CAST({value} AS BIGINT) AS STRING) "
            f"WHEN contains({text}, 'E') THEN coalesce({plain}, {text}) ELSE {text} END")


def _first_rows(spark: SparkSession, base_dir: str, n: int) -> DataFrame:
    """The first ``n`` data rows of every file's main table, with names and helpers."""
    renames = field_renames(spark, base_dir)
    a = keep_where(analysed(spark, base_dir), F.col("main").isNotNull())
    rows = unnest(a, F.slice("main.data", 1, n), "r",
                  ["file_id", F.col("main.columns").alias("columns"),
                   F.expr(extract.renamed_columns("main.columns", renames)).alias("names")])
    return rows.withColumn("fields", F.expr("map_from_arrays(columns, r.cells)"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5, m: int = 8) -> DataFrame:
    """First ``n`` rows and ``m`` columns of every file's cleaned main table.

    Columns are the renamed source columns then the helpers, in table order;
    numbers print in shortest decimal form and long texts are shortened.
    """
    rows = _first_rows(spark, base_dir, n).withColumn(
        "helpers", F.expr(let(extract.helper_places("columns"), lambda places: extract.helper_map(places, "r.cells"))))
    h = var("h")
    names = f"concat(names, {extract.helper_names('columns')})"
    values = (f"concat(r.cells, transform({extract.helper_names('columns')}, "
              f"{h} -> {number_text(f'try_element_at(helpers, {h})')}))")
    shown = unnest(rows, F.slice(F.arrays_zip(F.expr(names).alias("name"), F.expr(values).alias("value")), 1, m),
                   "c", ["file_id", F.col("r.row_no").alias("row_no")], pos="column_no")
    return shown.select("file_id", "row_no", "column_no", F.col("c.name").alias("column_name"),
                        F.expr(_shorten("c.value")).alias("value"))


def before_after(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Raw and cleaned helper values side by side for the first rows of each main table."""
    rows = _first_rows(spark, base_dir, n)
    pairs = unnest(rows, F.expr(extract.helper_pairs("columns", "fields")), "p",
                   ["file_id", F.col("r.row_no").alias("row_no")])
    return pairs.select("file_id", "row_no", F.col("p.field").alias("field"), F.col("p.raw").alias("raw"),
                        F.col("p.cleaned").alias("cleaned"))


def union_with_source(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """All cleaned main tables as one table, each row with the name of its source file.

    With ``columns`` (fields and helpers) each of them is a column, null where a
    table lacks it. Otherwise ``fields`` and ``helpers`` map the column names to
    values. Exports bring ever new headers, some of which differ only in case, so no fixed
    list of columns holds them all.
    """
    records = extract.clean_records(analysed(spark, base_dir), field_renames(spark, base_dir))
    values = ["fields", "helpers"] if columns is None else [
        F.expr(f"try_element_at({'helpers' if c.endswith(config.HELPER_SUFFIX) else 'fields'}, {lit(c)})").alias(c) for c in columns]
    return records.select("file_id", "row_no", *values, sources.base_name(F.col("path")).alias(config.UNION_SOURCE_COLUMN))


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quality score in [0, 100] per export file.

    completeness: share of non-blank cells in the cleaned main table;
    parse_rate: share of non-blank helper-field values that parsed to a number;
    score = 100 x the mean of the two (a failed file scores 0).
    """
    stored = analysed_files(spark, export_files(spark, base_dir))
    records = extract.clean_records(stored, field_renames(spark, base_dir))
    per_row = records.select(
        "file_id",
        F.expr(f"size(filter(map_values(fields), v -> {strip('v')} != ''))").alias("filled"),
        F.size("fields").alias("cells"),
        F.expr("size(filter(map_values(helpers), v -> v IS NOT NULL))").alias("parsed"),
        F.expr("size(filter(map_keys(helpers), k -> " + strip(
            f"try_element_at(fields, substring(k, 1, char_length(k) - {len(config.HELPER_SUFFIX)}))") + " != ''))").alias("parsable"))
    per_file = per_row.groupBy("file_id").agg(
        F.sum("filled").alias("filled"), F.sum("cells").alias("cells"),
        F.sum("parsed").alias("parsed"), F.sum("parsable").alias("parsable"))
    scored = extract.manifest(stored).join(per_file, "file_id", "left").select(
        "file_id", "path", "status", "n_rows",
        F.try_divide(F.col("filled").cast("double"), F.col("cells")).alias("completeness"),
        F.try_divide(F.col("parsed").cast("double"), F.col("parsable")).alias("parse_rate"))
    score = F.when(F.col("status") == "ok", F.round(
        100 * (F.coalesce("completeness", F.lit(0.0)) + F.coalesce("parse_rate", F.lit(1.0))) / 2, 2)) \
        .otherwise(F.lit(0.0))
    return scored.withColumn("score", score)


# Export base names are `<report>_<yyyymmdd>_<sequence>.<ext>`, sometimes with a leading underscore.
REPORT_NAME_PATTERN = r"^_?(.+?)_\d{8}_\d+\.[^.]+$"


def report_name(path: str) -> F.Column:
    """Report a file belongs to: its base name without date, sequence and suffix."""
    base = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    named = F.regexp_extract(base, REPORT_NAME_PATTERN, 1)
    return F.when(named != "", named).otherwise(F.regexp_replace(base, r"^_?(.*?)(\.[^.]*)?$", "$1"))


def table_layout_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct header layout per report and table name, with the file that introduced it.

    A layout is the ordered list of promoted column names of a recovered table.
    Layouts are numbered by first arrival within ``(report_name, table_name)``,
    so any layout after the first marks a dashboard change that field renames
    may not cover yet. One grouped pass with partial aggregation keyed by the
    layout; only the few distinct layouts of a report meet in the numbering
    window, however many files carry them.
    """
    a = analysed(spark, base_dir)
    headers = F.transform("tables", lambda t: F.struct(t["table_name"].alias("table_name"), t["columns"].alias("columns")))
    tables = a.select("file_id", "path", "modified", F.explode(headers).alias("t")).where(F.size("t.columns") > 0)
    keyed = tables.select(report_name("path").alias("report_name"),
                          F.coalesce(F.col("t.table_name"), F.lit("")).alias("table_name"),
                          F.col("t.columns").alias("columns"), "file_id", "path", "modified")
    layouts = keyed.groupBy("report_name", "table_name", "columns").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.min("modified").alias("first_seen"),
        F.max("modified").alias("last_seen"),
        F.min_by("path", F.struct("modified", "path")).alias("first_path"))
    order = Window.partitionBy("report_name", "table_name").orderBy("first_seen", "first_path", "columns")
    return layouts.select(
        "report_name", "table_name", "columns", F.size("columns").cast("int").alias("n_columns"),
        "n_tables", "first_seen", "last_seen", "first_path",
        F.row_number().over(order).cast("int").alias("layout_no"))
