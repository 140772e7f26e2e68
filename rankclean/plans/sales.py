"""Sales of products over the last day, week and 30 days, from the running totals that crawls report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankclean.operators import canonical
from rankclean.plans.price_history import NEEDED
from rankclean.sources.files import read_table

#: Calendar days that sales are worked out for.
SPANS = (1, 7, 30)


def rolling_sales(rows: DataFrame) -> DataFrame:
    """product_id, stats_date, total and sales_<n>d, from typed product rows with their ``violations``.

    For each product and day the latest valid crawl holds; then the latest update, the largest price and the largest
    total. As that is a maximum, neither the order of the crawls nor repeated ones matter. Sales are
    the total less the one of the latest day that lies at least so many days back; null if there is none.
    """
    valid = rows.where(F.size("violations") == 0).dropna(subset=[*NEEDED, "sales_volume"])
    best = F.max(F.struct("crawl_date", "update_date", "price", "sales_volume"))
    days = valid.groupBy("product_id", "stats_date").agg(best["sales_volume"].alias("total"))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("stats_date"))
    before = lambda span: F.last("total").over(by_day.rangeBetween(Window.unboundedPreceding, -span))
    return days.select("product_id", "stats_date", "total", *((F.col("total") - before(n)).alias(f"sales_{n}d") for n in SPANS))


def rolling_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and 30-day sales of every crawled product."""
    rules = canonical.load_field_rules(read_table(spark, base_dir, "field_rules"))
    return rolling_sales(canonical.canonical_rows(read_table(spark, base_dir, "product_crawls"), rules))
