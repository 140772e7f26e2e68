"""Quoted CSV cells, ordered bundle lines and printed numbers, on made-up values."""

import gzip
from pathlib import Path

from pyspark.sql import functions as F

from rankclean.plans.exports import number_text
from rankclean.sinks.writers import write_file_csvs
from rankclean.sources.plain_csv import csv_cells


def test_quotes_breaks_blanks_and_surplus_cells(spark):
    text = 'a,"b ""x"""\r\n" one ","two\nlines"\r\n\r\n3,"4,5",six\n'
    files = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "only,header")], "file_id long, text string")
    assert [tuple(r) for r in csv_cells(files).orderBy("row_no", "column_no").collect()] == [
        (1, 1, 0, "a", " one "), (1, 1, 1, 'b "x"', "two\nlines"),
        (1, 2, 0, "a", "3"), (1, 2, 1, 'b "x"', "4,5"), (1, 2, 2, None, "six")]


def test_bundle_keeps_line_order_and_files_apart(spark, tmp_path):
    lines = [(i, "/in", "a_cleaned.csv", n, f"{i}-{n}") for n in range(200, -2, -1) for i in (1, 2)]
    df = spark.createDataFrame(lines, "file_id long, source_dir string, entry string, line_no long, line string")
    write_file_csvs(df.repartition(7), str(tmp_path / "bundle"))
    parts = {int(p.parent.parent.name[8:]): gzip.decompress(p.read_bytes()).decode().split()
             for p in Path(tmp_path, "bundle").rglob("*.gz")}
    assert parts == {i: [f"{i}-{n}" for n in range(-1, 201)] for i in (1, 2)}


def test_numbers_print_without_exponents(spark):
    values = [0.0005, -1.5e-7, 12345678.25, 3.0, 0.25, 1e16, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").coalesce(1)
    assert [r[0] for r in df.select(F.expr(number_text("v"))).collect()] == [
        "0.0005", "-0.00000015", "12345678.25", "3", "0.25", "10000000000000000", None]
