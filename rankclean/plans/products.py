"""One record per product, put together from all the places that list it.

A product is known by its link without the query string. Each value is chosen by
an aggregate over single cells, keyed by product and column name. Spark combines
it before the shuffle, so a product that is listed millions of times is as cheap
to send as one listed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankclean import config
from rankclean.functions.arrays import keep_where, unnest
from rankclean.functions.text import is_blank, lit, strip
from rankclean.operators import extract
from rankclean.plans import exports
from rankclean.sources.files import read_table


def product_of(link: str) -> Column:
    """A product's link up to its first ``?``, stripped; null if nothing is left."""
    return F.nullif(F.expr(strip(f"substring_index({link}, '?', 1)")), F.lit(""))


def combine_tables(files: DataFrame) -> DataFrame:
    """Join the tables stacked in each export by product: file_id, report, product, n_tables, fields.

    All tables of a file that have a link column take part. ``fields`` maps each
    column name to the product's first non-blank value in order of sheet, table
    and row. Values never pass from one file to another, and products that only
    one table lists are kept. ``n_tables`` counts the tables that list the product.
    """
    tables = unnest(extract.analyse_exports(files).select("file_id", "report", "tables"), "tables", "t", ["file_id", "report"])
    tables = keep_where(tables, F.array_contains("t.columns", config.LINK_FIELD))
    rows = unnest(tables, "t.data", "row", ["file_id", "report", "t.sheet_no", "t.table_no", "t.columns"])
    link = extract.cell_of("columns", "row.cells", config.LINK_FIELD)
    listed = rows.withColumn("product", product_of(link)).where("product IS NOT NULL")
    cells = unnest(listed, F.arrays_zip(F.col("columns").alias("name"), F.col("row.cells").alias("value")), "c", [
        "file_id", "report", "product", F.struct("sheet_no", "table_no", "row.row_no").alias("at")])
    values = cells.where(f"NOT {is_blank('c.value')}").groupBy("file_id", "report", "product", "c.name").agg(
        F.min_by("c.value", "at").alias("value"),
        F.collect_set(F.when(F.col("c.name") == config.LINK_FIELD, F.struct("at.sheet_no", "at.table_no"))).alias("tables"))
    return values.groupBy("file_id", "report", "product").agg(
        F.max(F.size("tables")).alias("n_tables"),
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("fields"))


def merge_products(files: DataFrame, renames: dict[str, str]) -> DataFrame:
    """The main tables of all ``files`` as one list of products, each value from the newest export that has it.

    Newest is the latest ``modified``, then the largest ``file_id``, then the
    row furthest up. ``fields`` maps the renamed columns to values, and ``helpers``
    holds the numbers read from just these values. No order of merging the files
    changes the result. ``n_files``, ``first_seen`` and ``last_seen`` tell which files list the product.
    """
    main = exports.analysed_files(files.sparkSession, files).where(extract.is_clean())       # stored, as it is read twice
    tables = main.select("file_id", "modified", F.col("main.columns").alias("columns"), F.col("main.data").alias("data"),
                         F.expr(extract.renamed_columns("main.columns", renames)).alias("renamed"),
                         F.expr(extract.helper_places("main.columns")).alias("places"))
    rows = unnest(tables, "data", "row", ["file_id", "modified", "columns", "renamed", "places"])
    link = extract.cell_of("columns", "row.cells", config.LINK_FIELD)
    listed = rows.withColumn("product", product_of(link)).where("product IS NOT NULL").withColumn(
        "numbers", F.expr(extract.helper_map("places", "row.cells")))
    cell = F.arrays_zip(F.col("columns").alias("header"), F.col("renamed").alias("name"), F.col("row.cells").alias("value"))
    cells = unnest(listed, cell, "c", ["product", "numbers", F.struct(
        "modified", "file_id", (-F.col("row.row_no")).alias("up")).alias("at")]).where(f"NOT {is_blank('c.value')}")
    helper = f"concat(c.header, {lit(config.HELPER_SUFFIX)})"
    found = F.expr(f"named_struct('name', c.name, 'value', c.value, 'helper', CASE WHEN map_contains_key(numbers, {helper}) "
                   f"THEN named_struct('key', {helper}, 'value', numbers[{helper}]) END)")
    newest = cells.select("product", "at", found.alias("found")).groupBy("product", "found.name").agg(
        F.max_by("found", "at").alias("found"))
    values = newest.groupBy("product").agg(
        F.map_from_entries(F.collect_list(F.struct("found.name", "found.value"))).alias("fields"),
        F.map_from_entries(F.collect_list("found.helper")).alias("helpers"))
    # The files are counted by themselves: a pair of product and file is much smaller than its cells.
    seen = listed.select("product", "file_id", "modified").distinct().groupBy("product").agg(
        F.count("*").alias("n_files"), F.min("modified").alias("first_seen"), F.max("modified").alias("last_seen"))
    return seen.join(values, "product")


def combine_export_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranking and catalogue tables stacked in each report export, joined by product."""
    return combine_tables(read_table(spark, base_dir, "report_exports"))


def merged_product_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """All products of all exports, without repeats and with their newest values."""
    return merge_products(exports.export_files(spark, base_dir), exports.field_renames(spark, base_dir))
