"""Ordinary quoted CSV: the cells of decoded text files, with quoted line breaks and doubled quotes."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

CELLS = "file_id long, row_no long, column_no int, column_name string, value string"
#: Cells handed back to Spark at a time.
CHUNK = 50_000


def cells_of(text: str) -> Iterator[tuple[int, int, str | None, str]]:
    """Record number from 1, column number from 0, column name and value of each cell below the header."""
    csv.field_size_limit(sys.maxsize)
    records = (record for record in csv.reader(io.StringIO(text, newline="")) if record)
    names = next(records, [])
    for row_no, record in enumerate(records, 1):
        for at, value in enumerate(record):
            yield row_no, at, names[at] if at < len(names) else None, value


def csv_cells(files: DataFrame) -> DataFrame:
    """The cells of ``files`` (file_id, text), one row each; a null or empty text has none."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, text in zip(batch["file_id"], batch["text"]):
                cells = cells_of(text or "")
                while chunk := [(file_id, *cell) for cell in islice(cells, CHUNK)]:
                    yield pd.DataFrame(chunk, columns=["file_id", "row_no", "column_no", "column_name", "value"])

    return files.select("file_id", "text").mapInPandas(parse, CELLS)
