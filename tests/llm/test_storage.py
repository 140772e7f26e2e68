"""What a run leaves on disk."""

from pyspark.sql import functions as F


def shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in (file.getName() for file in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(blocks.getAllFiles()))
            if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark, workspace):
    before = shuffle_files(spark)
    stored = workspace.store(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert not shuffle_files(spark) - before
    assert stored.count() == 10
