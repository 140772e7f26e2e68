"""Export files cleaned as they arrive: Structured Streaming and incremental runs.

Arriving export files land as Parquet batches of ``export_files`` rows in a
landing folder. The stream reads them in arrival order (oldest landed file
first), cleans each micro-batch with the same per-file projection as the batch
job, and writes each micro-batch to its own folder keyed by batch id with
overwrite — so a batch replayed after a failure replaces its own output and
every file's rows are written exactly once. No aggregation state is kept, so
late files (arriving long after the date in their name) are simply cleaned
whenever they land; nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankclean.operators import extract
from rankclean.sinks.runs import is_finished, numbered_runs

RECORDS = "records"
MANIFEST = "manifest"


def _stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing))


def run_clean_stream(spark: SparkSession, landing: str, schema: StructType, renames: dict[str, str],
                     out_dir: str, checkpoint: str, files_per_batch: int = 1,
                     with_records: bool = True) -> None:
    """Run the cleaning stream until every landed file is processed (restartable).

    Writes ``<out>/records/batch=<id>`` (cleaned rows, when ``with_records``)
    and ``<out>/manifest/batch=<id>`` per micro-batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the micro-batch's analysis, so it is kept for the
        # batch (memory, spilling to disk) and recovered once per file.
        analysed = extract.outcomes(extract.analyse_exports(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if with_records:
                extract.clean_records(analysed, renames).write.mode("overwrite") \
                    .parquet(f"{out_dir}/{RECORDS}/batch={batch_id}")
            extract.manifest(analysed).write.mode("overwrite").parquet(f"{out_dir}/{MANIFEST}/batch={batch_id}")
        finally:
            analysed.unpersist()

    query = (_stream(spark, landing, schema, files_per_batch).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_output(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """All micro-batch outputs of one kind, without the batch column."""
    return spark.read.option("basePath", f"{out_dir}/{kind}").parquet(f"{out_dir}/{kind}").drop("batch")


# ------------------------------------------------------------ incremental

_FILE = ["file_id", "path", "length", "modified"]


class IncrementalExports:
    """Cleaned export files kept up to date over repeated runs, in one folder.

    Each run writes the rows of new and changed files to a folder of its own
    and then their manifest entries. The finished manifest commits the run: a
    run stopped earlier counts for nothing and its files are cleaned again. A
    file's rows are those of the last run that has an entry for it, so a changed
    file leaves no earlier rows behind, even if it yields none now.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _entries(self, files: DataFrame, schema: StructType) -> DataFrame:
        """The last manifest entry of each of ``files`` that has not changed since."""
        runs = [path for path in numbered_runs(self.spark, f"{self.folder}/{MANIFEST}").values() if is_finished(self.spark, path)]
        entries = self.spark.read.schema(schema).parquet(*runs) if runs else self.spark.createDataFrame([], schema)
        last = entries.groupBy("file_id", "path").agg(F.max_by(F.struct(*schema.names), "run").alias("entry")).select("entry.*")
        return last.join(files.select(*_FILE), _FILE, "left_semi")

    def update(self, files: DataFrame, renames: dict[str, str]) -> tuple[DataFrame, DataFrame]:
        """Clean what is new or changed in ``files``; return the cleaned rows and the manifest of all of them."""
        taken = {**numbered_runs(self.spark, f"{self.folder}/{RECORDS}"), **numbered_runs(self.spark, f"{self.folder}/{MANIFEST}")}
        run = max(taken, default=0) + 1

        def results(of: DataFrame) -> tuple[DataFrame, DataFrame]:
            number = F.lit(run).alias("run")
            return (extract.clean_records(of, renames).select("*", number),
                    extract.manifest(of, ["length", "modified", number]))

        records, entries = results(extract.outcomes(extract.analyse_exports(files)))
        todo = files.join(self._entries(files, entries.schema), _FILE, "left_anti")
        analysed = extract.outcomes(extract.analyse_exports(todo)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for kind, rows in zip((RECORDS, MANIFEST), results(analysed)):
                rows.write.parquet(f"{self.folder}/{kind}/run={run}")
        finally:
            analysed.unpersist()
        current = self._entries(files, entries.schema)
        kept = self.spark.read.schema(records.schema).parquet(*numbered_runs(self.spark, f"{self.folder}/{RECORDS}").values())
        return (kept.join(current.select("file_id", "path", "run"), ["file_id", "path", "run"], "left_semi").drop("run")
                .select("file_id", "path", "table_name", "row_no", "fields", "helpers"),
                current.drop("length", "modified", "run"))
