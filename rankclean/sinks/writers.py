"""Writers for cleaned tables: Parquet, CSV, JSON Lines, BOM CSV, one output per source.

Outputs are Spark output folders (one part file per writing task). CSV keeps
white space, quotes with ``"`` doubled inside, writes null as an empty field
and ``''`` as ``""``; JSON writes every column, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankclean.functions.text import lit
from rankclean.session import small_batches
from rankclean.sources.files import base_name, stem

BOM = "\ufeff"
# Read-side null marker: an unquoted empty field reads as this and then as null.
NULL_MARK = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_parquet(df: DataFrame, path: str, force: bool = False) -> str:
    """Write Parquet; an existing target is an error unless ``force`` replaces it."""
    with small_batches(df.sparkSession):
        df.write.mode("overwrite" if force else "errorifexists").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, force: bool = False, compression: str | None = None) -> str:
    """Write UTF-8 CSV with a header row (values are not trimmed)."""
    writer = df.write.mode("overwrite" if force else "errorifexists").options(**CSV_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its original types.

    An unquoted empty field is null and a quoted one (``""``) is ``''``: the
    null marker is a control character that the writer never emits on its own,
    so the two stay apart.
    """
    return spark.read.schema(schema).options(
        header="true", quote='"', escape='"', multiLine="true", nullValue=NULL_MARK, emptyValue="",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)


def write_json(df: DataFrame, path: str, force: bool = False) -> str:
    """Write JSON Lines, one object per row, every column present (nulls as null)."""
    df.write.mode("overwrite" if force else "errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def write_csv_bom(df: DataFrame, path: str, force: bool = False, compression: str | None = None) -> str:
    """CSV whose every file starts with a UTF-8 byte-order mark, for spreadsheet users.

    The mark is carried by the first header name, which Spark writes first in
    each part file; the name must need no quoting.
    """
    first = df.columns[0]
    return write_csv(df.withColumnRenamed(first, BOM + first), path, force, compression)


def read_csv_bom(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read BOM CSV back: the mark is removed from the first column name."""
    fields = list(schema.fields)
    marked = StructType([type(fields[0])(BOM + fields[0].name, fields[0].dataType, True)] + fields[1:])
    df = read_csv(spark, path, marked)
    return df.withColumnRenamed(BOM + fields[0].name, fields[0].name)


# ------------------------------------------------------------ per source

def output_name(path_col: str, extension: str):
    """``<stem>_cleaned.<ext>`` of a source path column."""
    return F.concat(stem(F.col(path_col)), F.lit(f"_cleaned.{extension}"))


def source_folder(path_col: str):
    return F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)


# ------------------------------------------------------- per-file CSV text

def csv_field(value: str) -> str:
    """SQL rendering one CSV field: null empty, '' quoted, specials quoted and doubled."""
    return (f"CASE WHEN {value} IS NULL THEN '' WHEN {value} = '' THEN '\"\"' "
            f"WHEN {value} RLIKE '[\",\\\\r\\\\n]' THEN concat('\"', replace({value}, '\"', '\"\"'), '\"') "
            f"ELSE {value} END")


def csv_line(values: str) -> str:
    return f"array_join(transform({values}, x -> {csv_field('x')}), ',')"


def write_file_csvs(lines: DataFrame, root: str, compression: str | None = "gzip") -> str:
    """Write pre-rendered CSV lines in order, one output per file, at ``source_dir=/file_id=/entry=``.

    ``lines`` holds ``file_id, source_dir, entry, line_no, line``. The writer
    keeps rows that are already sorted by its partition columns as they are, so
    these come first in the order; none may be nullable, or it sorts again.
    """
    folders = ["source_dir", "file_id", "entry"]
    filled = lines.withColumns({"source_dir": F.coalesce("source_dir", F.lit("")), "entry": F.coalesce("entry", F.lit(""))})
    ordered = filled.repartition("file_id").sortWithinPartitions(*folders, "line_no")
    writer = ordered.select(*folders, "line").write.mode("errorifexists").partitionBy(*folders)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(root)
    return root


def header_line(names: str) -> str:
    """BOM plus the CSV header of an array of names."""
    return f"concat({lit(BOM)}, {csv_line(names)})"


__all__ = [
    "write_parquet", "write_csv", "read_csv", "write_json", "write_csv_bom", "read_csv_bom",
    "write_file_csvs", "csv_line", "header_line", "base_name",
]
