"""Uploaded CSV files with ordinary quoting, cleaned leniently, each by the columns it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankclean import config
from rankclean.functions import numbers
from rankclean.functions.text import array_of, let, lit, var
from rankclean.plans.exports import number_text
from rankclean.session import new_run_dir
from rankclean.sinks import writers
from rankclean.sources.files import read_table
from rankclean.sources.quoted_uploads import HEADER, upload_records


def lenient_numbers(fields: str) -> str:
    """The lenient cleaner's numbers for a map from column name to text.

    In order: the commission, then ``<column>_min``, ``_max`` and ``_avg`` of
    each sales, revenue and rate column, then the exact amounts.
    """
    def entries(condition: str, value) -> str:
        e = var("e")
        return f"transform(filter(map_entries({fields}), {e} -> {condition.format(key=f'{e}.key')}), {e} -> {value(e)})"

    def number(rule):
        return lambda e: f"named_struct('key', {e}.key, 'value', {rule(f'{e}.value')})"

    def parts(e: str) -> str:
        parsed = (f"CASE WHEN contains({e}.key, {lit(config.LENIENT_RATE_MARKER)}) THEN {numbers.rate_range(f'{e}.value')} "
                  f"ELSE {numbers.range_lenient(f'{e}.value')} END")
        return let(parsed, lambda r: "array(" + ", ".join(
            f"named_struct('key', concat({e}.key, '_{part}'), 'value', {r}.{part})" for part in ("min", "max", "avg")) + ")")

    return (f"map_from_entries(concat({entries('{key} = ' + lit(config.COMMISSION_FIELD), number(numbers.lenient_commission))}, "
            f"flatten({entries('{key} RLIKE ' + lit(config.LENIENT_RANGE_PATTERN), parts)}), "
            f"{entries('array_contains(' + array_of(config.AMOUNT_FIELDS) + ', {key})', number(numbers.coerce_numeric))}))")


def _csv_lines(rows: DataFrame) -> DataFrame:
    """Each file's cleaned table as CSV lines: its descriptive columns, then its numbers."""
    f, n = var("f"), var("n")
    texts = f"filter({array_of(config.LENIENT_TEXT_FIELDS)}, {f} -> map_contains_key(fields, {f}))"
    values = f"concat(transform({texts}, {f} -> fields[{f}]), transform(map_values(numbers), {n} -> {number_text(n)}))"
    line = (f"CASE WHEN record_no = {HEADER} THEN {writers.header_line(f'concat({texts}, map_keys(numbers))')} "
            f"ELSE {writers.csv_line(values)} END")
    return rows.select("file_id", writers.source_folder("path").alias("source_dir"), writers.output_name("path", "csv").alias("entry"),
                       F.col("record_no").alias("line_no"), F.expr(line).alias("line"))


def clean_uploads(files: DataFrame, out_dir: str, charsets: list[str] = config.UPLOAD_CHARSETS) -> DataFrame:
    """Read ``files`` (file_id, path, content) as quoted CSV and clean them leniently.

    Writes ``<out>/cleaned``, one CSV with a byte-order mark for each file;
    ``<out>/merged``, the rows of all of them; and ``<out>/failed``, the files
    that could not be read, with the error. Returns the merged rows: ``fields``
    holds each record's texts by column name and ``numbers`` what was read from them.
    """
    spark = files.sparkSession
    writers.write_parquet(upload_records(files, charsets), f"{out_dir}/records")       # each file is parsed once
    records = spark.read.parquet(f"{out_dir}/records")
    writers.write_parquet(records.where("error IS NOT NULL").select("file_id", "path", "error"), f"{out_dir}/failed")
    cleaned = records.where("error IS NULL").drop("error").withColumn("numbers", F.expr(lenient_numbers("fields")))
    writers.write_parquet(cleaned, f"{out_dir}/merged")
    merged = spark.read.parquet(f"{out_dir}/merged")
    writers.write_file_csvs(_csv_lines(merged), f"{out_dir}/cleaned", compression=None)
    return merged.where(F.col("record_no") != HEADER)


def clean_quoted_uploads(spark: SparkSession, base_dir: str, charsets: list[str] = config.UPLOAD_CHARSETS,
                         out_dir: str | None = None) -> DataFrame:
    """Every uploaded CSV file, its raw values and the numbers read from them side by side."""
    return clean_uploads(read_table(spark, base_dir, "quoted_uploads"), out_dir or new_run_dir(spark, "clean_quoted_uploads"), charsets)
