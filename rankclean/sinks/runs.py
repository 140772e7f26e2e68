"""Numbered output folders ``run=<number>`` of jobs that build on their earlier runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rankclean.session import hadoop_path


def numbered_runs(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folders ``run=<number>`` in ``folder`` by number, finished or not."""
    path, fs = hadoop_path(spark, folder)
    found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    return {int(p.getName()[4:]): p.toString() for p in found if p.getName().startswith("run=")}


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether the write of ``folder`` came to its end."""
    path, fs = hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)
