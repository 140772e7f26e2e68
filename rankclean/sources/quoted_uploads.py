"""Uploaded CSV files with ordinary quoting: each record with its values by column name."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import chain, islice

import pandas as pd
from pyspark.sql import DataFrame

from rankclean.sources.files import decode_first

RECORDS = "file_id long, path string, record_no long, fields map<string,string>, error string"
#: Number of the record that only holds a file's column names.
HEADER = -1
#: Records handed back to Spark at a time.
CHUNK = 5000
#: Stands after the last line. It is a record of two empty fields, unless a quote is still open there.
END = ","


def records_of(text: str) -> Iterator[list[str]]:
    """The records of a CSV text without its empty lines; raises ValueError if it ends inside quotes."""
    csv.field_size_limit(sys.maxsize)
    last = None
    for record in csv.reader(chain(io.StringIO(text, newline=""), [END])):
        if last:
            yield last
        last = record
    if last != ["", ""]:
        raise ValueError("the file ends inside quotes")


def column_names(header: list[str]) -> list[str]:
    """Names of their own for all columns: a repeated ``x`` becomes ``x.1``, ``x.2``, and a blank one ``col_<position>``."""
    wanted = [name if name.strip() else f"col_{at}" for at, name in enumerate(header)]
    names, used = [], set()
    for name in wanted:
        free, number = name, 0
        while free in used or number and free in wanted:
            number += 1
            free = f"{name}.{number}"
        used.add(free)
        names.append(free)
    return names


def _rows(text: str) -> Iterator[tuple[int, dict[str, str | None]]]:
    records = records_of(text)
    names = column_names(next(records, []))
    yield HEADER, dict.fromkeys(names)
    for number, record in enumerate(records):
        if len(record) > len(names):
            here = column_names(names + [""] * (len(record) - len(names)))
        else:
            here, record = names, record + [""] * (len(names) - len(record))
        yield number, {name: value or None for name, value in zip(here, record)}


def upload_records(files: DataFrame, charsets: list[str]) -> DataFrame:
    """The records of ``files`` (file_id, path, content), in the first of ``charsets`` that decodes a whole file.

    A file's first row is number ``HEADER`` and names its columns. The others
    are numbered from 0 and map each column name to its value, null if empty
    or missing. Fields beyond the header stand under ``col_<position>``. A file
    that is empty, undecodable or ends inside quotes has a single row, with ``error`` set.
    """

    def checked(content: bytes | None) -> str:
        if not content:
            raise ValueError("the file is empty")
        text = decode_first(content, charsets)[1]
        if text is None:
            raise ValueError(f"the file is in none of the charsets {', '.join(charsets)}")
        if not sum(1 for _ in records_of(text)):
            raise ValueError("the file is empty")
        return text

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file_id", "path", "record_no", "fields", "error"]
        for batch in batches:
            for file_id, path, content in zip(batch["file_id"], batch["path"], batch["content"]):
                try:
                    rows = _rows(checked(content))
                except ValueError as error:
                    failed = pd.DataFrame([(file_id, path, None, None, str(error))], columns=columns)
                    yield failed.astype({"record_no": "Int64"})
                    continue
                while chunk := [(file_id, path, *row, None) for row in islice(rows, CHUNK)]:
                    yield pd.DataFrame(chunk, columns=columns)

    return files.select("file_id", "path", "content").mapInPandas(parse, RECORDS)
