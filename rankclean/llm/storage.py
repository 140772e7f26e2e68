"""Intermediate tables of a run, written to the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankclean.session import new_run_dir

#: With this setting Spark deletes the shuffle files of a query when it ends, not when the driver's memory is next tidied.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Tables that one run writes and reads again, to cut lineage and to compute costly steps once.

    A lost executor costs nothing that has been stored. Only tables stored by
    this object can be dropped through it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.stored: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return it as read back; what was shuffled for it is freed at once."""
        self.stored.add(name)
        before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            # A new DataFrame, as one made before the setting keeps its shuffle files.
            df.select("*").write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table of this run that no later step reads."""
        self.stored.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
