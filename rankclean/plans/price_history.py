"""The price history of every product, kept up to date from successive crawl batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankclean.operators import canonical
from rankclean.session import new_run_dir
from rankclean.sinks.runs import is_finished, numbered_runs
from rankclean.sources.files import read_table

NEEDED = ["product_id", "stats_date", "crawl_date", "price"]


def price_periods(days: DataFrame) -> DataFrame:
    """The runs of days with an unchanged price, from one row for each product and day.

    Days without a price do not end a period. ``valid_to`` is the first day of
    the next period, null for the last one.
    """
    product = Window.partitionBy("product_id")
    by_day = product.orderBy("stats_date")
    at = days.select("product_id", "stats_date", "best.price", F.row_number().over(by_day).alias("at"),
                     F.count("*").over(product).alias("all"),
                     F.coalesce(~F.lag("best.price").over(by_day).eqNullSafe(F.col("best.price")), F.lit(True)).alias("changed"))
    next_at = F.coalesce(F.lead("at").over(by_day), F.col("all") + 1)
    return at.where("changed").select(
        "product_id", F.col("stats_date").alias("valid_from"), F.lead("stats_date").over(by_day).alias("valid_to"),
        "price", (next_at - F.col("at")).cast("bigint").alias("n_days"))


class PriceHistory:
    """A price history in one folder, into which crawl batches are merged in any order.

    For each product and day the latest valid crawl holds; then the latest
    update, then the largest price. As that is a maximum, merging a batch again
    changes nothing. Each merge writes the days and then the periods to folders
    of its own; a stopped merge leaves the history as it was.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge typed product rows with their ``violations``; return the periods.

        Rows that break a rule or lack a needed value go to ``quarantine``, with the fields at fault as ``reasons``.
        """
        days, periods = (numbered_runs(self.spark, f"{self.folder}/{kind}") for kind in ("days", "periods"))
        quarantine = numbered_runs(self.spark, f"{self.folder}/quarantine")
        run = max([0, *days, *periods, *quarantine]) + 1
        finished = [n for n, path in periods.items() if is_finished(self.spark, path)]
        path = lambda kind: f"{self.folder}/{kind}/run={run}"

        missing = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in NEEDED)))
        judged = rows.withColumn("reasons", F.array_union("violations", missing)).drop("violations")
        judged.where(F.size("reasons") > 0).write.parquet(path("quarantine"))
        best = judged.where(F.size("reasons") == 0).select(
            "product_id", "stats_date", F.struct("crawl_date", "update_date", "price").alias("best"))
        if finished:
            best = best.unionByName(self.spark.read.parquet(days[max(finished)]))
        best.groupBy("product_id", "stats_date").agg(F.max("best").alias("best")).write.parquet(path("days"))
        price_periods(self.spark.read.parquet(path("days"))).write.parquet(path("periods"))
        return self.spark.read.parquet(path("periods"))


def product_price_history(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge all batches of ``product_crawls`` at once into the history in ``history_dir``.

    Any grouping of batches gives the same history, so waiting batches need no merge of their own.
    """
    crawls = read_table(spark, base_dir, "product_crawls")
    rules = canonical.load_field_rules(read_table(spark, base_dir, "field_rules"))
    history = PriceHistory(spark, history_dir or new_run_dir(spark, "price_history"))
    return history.merge(canonical.canonical_rows(crawls, rules))
