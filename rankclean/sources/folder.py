"""Export files that lie in a storage folder, read as a table of files.

The folder is listed once, which brings names and sizes, but no content, to the
driver; the tasks read the files. Names that start with ``_`` or a dot count like any others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankclean.session import hadoop_path, open_store
from rankclean.sources.files import READ_BYTES, glob_to_regex

#: Subfolder of a cleaned folder that holds the outputs and is never read.
OUTPUTS = "cleaned"
FILES = "path string, modified timestamp, length long, content binary"
#: Files that Hadoop keeps beside those it writes to local folders.
CHECKSUMS = re.compile(r"\..*\.crc$", re.DOTALL)
#: Bytes of files for each task, about.
TASK_BYTES = 1 << 25


def _listed(store: fs.FileSystem, folder: str, pattern: str) -> list[tuple]:
    """Relative path, time in microseconds and size of every matching file at any depth, without the outputs."""
    matches, found = re.compile(glob_to_regex(pattern)), []
    start = len(folder) + 1
    for top in store.get_file_info(fs.FileSelector(folder)):
        inside = [top] if top.is_file else [] if top.base_name == OUTPUTS else store.get_file_info(
            fs.FileSelector(top.path, recursive=True))
        found += [(info.path[start:], info.mtime_ns // 1000, info.size) for info in inside
                  if info.is_file and matches.match(info.base_name) and not CHECKSUMS.match(info.base_name)]
    return found


def read_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every file in ``folder`` and its subfolders whose base name matches the glob ``pattern``, case-sensitively.

    Returns file_id (a hash of the path), path (relative to the folder),
    modified, length and content. Files below ``cleaned`` are left out. No match
    raises ``ValueError``. Every machine must reach the folder: a mounted folder or HDFS.
    """
    root = hadoop_path(spark, folder)[0].toString().rstrip("/")
    store, top = open_store(root)
    files = _listed(store, top, pattern)
    if not files:
        raise ValueError(f"no file in {folder} matches {pattern!r}")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(root)
        for batch in batches:
            # So many rows at a time that their content stays small.
            for _, some in batch.groupby(batch["length"].cumsum() // READ_BYTES):
                contents = []
                for path in some["path"]:
                    with store.open_input_file(f"{top}/{path}") as file:
                        contents.append(file.read())
                yield some.assign(content=contents)

    tasks = max(4 * spark.sparkContext.defaultParallelism, sum(size for _, _, size in files) // TASK_BYTES)
    listed = spark.createDataFrame(files, "path string, micros long, length long").repartition(tasks, "path")
    return listed.select("path", F.timestamp_micros("micros").alias("modified"), "length").mapInPandas(read, FILES).select(
        F.xxhash64("path").alias("file_id"), "path", "modified", "length", "content")
