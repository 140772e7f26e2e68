"""Rows of workbook exports, handed to Spark in batches while the sheets are still being read."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankclean.functions.arrays import spread
from rankclean.sources.files import is_legacy_workbook, with_kind
from rankclean.sources.workbook_xml import UnreadableWorkbook, stream_sheets

BATCH_CELLS = 1 << 16

ROW_FIELDS = [T.StructField("sheet_no", T.IntegerType()), T.StructField("sheet", T.StringType()),
              T.StructField("row_no", T.LongType()), T.StructField("cells", T.ArrayType(T.StringType()))]
ARROW_ROW = [("sheet_no", pa.int32()), ("sheet", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string()))]


def _read_rows(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in files:
        schema = pa.schema([batch.schema.field("file_id"), *ARROW_ROW])
        for file_id, content in zip(batch["file_id"], batch["content"]):
            try:
                for sheet_no, name, width, rows in stream_sheets(content.as_py()):
                    for some in batched(rows, max(1, BATCH_CELLS // width)):
                        yield pa.RecordBatch.from_pylist([
                            {"file_id": file_id.as_py(), "sheet_no": sheet_no, "sheet": name, "row_no": row_no, "cells": cells}
                            for row_no, cells in some], schema)
            except UnreadableWorkbook:
                continue


def workbook_rows(files: DataFrame) -> DataFrame:
    """Every present row of every non-empty sheet of the readable workbooks among ``files``.

    A task holds one workbook's compressed bytes, its shared texts and one batch of
    rows, so a sheet may have any number of rows. Cells are padded with null to the sheet's width.
    """
    books = with_kind(files).where((F.col("kind") == "excel") & ~is_legacy_workbook(F.col("path")) & F.col("content").isNotNull())
    return spread(books.select("file_id", "content"), "file_id").mapInArrow(
        _read_rows, T.StructType([files.schema["file_id"], *ROW_FIELDS]))
