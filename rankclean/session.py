"""Session helpers: building a session for the command line, and shared folders.

Jobs that cut lineage or write intermediate tables use the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a session that runs on a single
machine gets a folder of that machine when none is named.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Bytes of rows that Spark hands to Python at a time; by default only their number is limited, and a row may hold a whole file.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 22) -> Iterator[None]:
    """Within it, queries hand their rows to Python in batches of about ``size`` bytes, whatever the number of rows."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def build_session(app_name: str = "rankclean", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory and re.match(r"local($|\[)", spark.sparkContext.master):
        directory = tempfile.mkdtemp(prefix="rankclean-shared-")
        spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write outputs or cut lineage "
            "need a shared folder (set it with SparkContext.setCheckpointDir)")
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def read_path(path: str) -> str:
    """A path for Spark's readers, which take brackets, stars and question marks for patterns."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def hadoop_path(spark: SparkSession, name: str):
    """A path in any storage that Spark can reach, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path), system


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, which every machine must reach, and the folder's path in it."""
    scheme, host, path = re.match(r"(?:([\w+.-]+):)?(?://([^/]*))?(.*)", folder, re.DOTALL).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    store, base = fs.FileSystem.from_uri(f"{scheme}://{host or ''}/")
    return store, base.rstrip("/") + path
