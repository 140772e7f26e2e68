"""Export files as a table: listing, classification and decoding.

An export file is one row ``(file_id, path, modified, length, content)``; a file's
bytes never leave the row they arrived in, so every per-file step is a narrow
transformation that runs where the row was read, across all files at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankclean import config
from rankclean.functions.text import regex_quote

BOM_HEX = "EFBBBF"
#: Files of so many bytes together are read in Python before their results go back to Spark.
READ_BYTES = 1 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a dataset folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def stem(path: Column) -> Column:
    """Base name without its last suffix."""
    name = base_name(path)
    return F.when(name.rlike(r"^.+\.[^.]*$"), F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)) \
        .otherwise(name)


def glob_to_regex(pattern: str) -> str:
    """Translate a shell-style glob (``*``, ``?``, ``[...]``) to an anchored regex."""
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 2 if i + 1 < len(pattern) and pattern[i + 1] in "!^" else i + 1)
            if end == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1:end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(regex_quote(ch))
        i += 1
    out.append("$")
    return "(?s)" + "".join(out)


def file_kind(path: Column) -> Column:
    """``excel`` for ``.xlsx``/``.xls`` in any case, else ``text``."""
    lower = F.lower(path)
    is_book = F.lit(False)
    for suffix in config.WORKBOOK_SUFFIXES:
        is_book = is_book | lower.endswith(suffix)
    return F.when(is_book, F.lit("excel")).otherwise(F.lit("text"))


def is_legacy_workbook(path: Column) -> Column:
    return F.lower(path).endswith(config.LEGACY_WORKBOOK_SUFFIX)


def with_kind(files: DataFrame) -> DataFrame:
    return files.withColumn("kind", file_kind(F.col("path")))


def file_inventory(files: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """Files whose base name matches ``pattern`` (case-sensitive), with sizes.

    Raises ``ValueError`` when nothing matches.
    """
    matched = files.where(base_name(F.col("path")).rlike(glob_to_regex(pattern))) \
        .select("file_id", "path", "length")
    if matched.isEmpty():
        raise ValueError(f"no export file matches {pattern!r}")
    return matched


def _length(result: object) -> int:
    """Characters or bytes of what was read from a file: a text, bytes, a tuple of them, or None."""
    return sum(map(_length, result)) if isinstance(result, tuple) else len(result or "")


def read_in_turn(batches: Iterator[pd.Series], read: Callable[[bytes | None], object]) -> Iterator[list]:
    """What ``read`` makes of each file's content, in lists of bounded size.

    Results can be many times as large as the files, so those of a whole batch are never held together.
    """
    for contents in batches:
        results, size = [], 0
        for content in contents:
            results.append(read(content))
            size += max(len(content or b""), _length(results[-1]))
            if size >= READ_BYTES:
                yield results
                results, size = [], 0
        if results:
            yield results


# ------------------------------------------------------------------ decoding

_LEGACY_SCHEMA = T.StructType([
    T.StructField("charset", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("salvaged", T.StringType()),
])


def _decode_legacy_one(content: bytes | None):
    if content is None:
        return None, None, None
    for charset in ("gbk", "gb18030"):
        try:
            return charset, content.decode(charset), None
        except UnicodeDecodeError:
            continue
    return (config.LOSSY_CHARSET, content.decode("utf-8", errors="replace").removeprefix("\ufeff"),
            content.decode("utf-8", errors="ignore").removeprefix("\ufeff"))


@F.pandas_udf(_LEGACY_SCHEMA)
def _decode_legacy(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decode bytes that are not UTF-8: GBK, then GB18030, else lossy UTF-8.

    Only files that failed the JVM-side UTF-8 check reach this function; all
    others arrive as nulls, so no bytes of UTF-8 files cross to Python.
    """
    for decoded in read_in_turn(contents, _decode_legacy_one):
        yield pd.DataFrame(decoded, columns=["charset", "text", "salvaged"])


def with_decoded(files: DataFrame, content: Column | None = None) -> DataFrame:
    """Add ``charset``, ``lossy``, ``text`` and ``salvaged_text`` to a table of files.

    The whole content is tested: UTF-8 (with or without a byte-order mark) is
    checked and decoded in the JVM; anything else goes to a vectorised Python
    decoder. ``salvaged_text`` is the file read as UTF-8 with bad bytes dropped,
    set only for lossy files (the title-section fallback reads that form).
    """
    raw = F.col("content") if content is None else content
    valid = F.is_valid_utf8(raw)
    bom = F.hex(F.substring(raw, 1, 3)) == BOM_HEX
    utf8_text = F.decode(raw, "UTF-8")
    staged = files.withColumn("_utf8", valid).withColumn("_bom", bom) \
        .withColumn("_legacy", _decode_legacy(F.when(~F.col("_utf8"), raw)))
    legacy = F.col("_legacy")
    charset = F.when(F.col("_utf8") & F.col("_bom"), F.lit("utf-8-bom")) \
        .when(F.col("_utf8"), F.lit("utf-8")).otherwise(legacy.getField("charset"))
    text = F.when(F.col("_utf8") & F.col("_bom"), F.substr(utf8_text, F.lit(2))) \
        .when(F.col("_utf8"), utf8_text).otherwise(legacy.getField("text"))
    return staged.withColumns({
        "charset": charset,
        "lossy": charset == config.LOSSY_CHARSET,
        "text": text,
        "salvaged_text": legacy.getField("salvaged"),
    }).drop("_utf8", "_bom", "_legacy")


def decode_first(content: bytes, charsets: list[str]) -> tuple[str | None, str | None]:
    """The first of ``charsets`` that decodes all of ``content``, and the text without byte-order mark; nulls if none does."""
    for charset in charsets:
        try:
            return charset, content.decode(charset).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
    return None, None


def decode_files(files: DataFrame, charsets: list[str] | None = None) -> DataFrame:
    """Text exports decoded with the first charset that reads the whole file.

    With ``charsets`` these are tried, in order, and a file that none of them
    reads has neither charset nor text. By default UTF-8, GBK and GB18030 are
    tried, and other files are read as UTF-8 with marks for bad bytes (``lossy``).
    """
    text_files = with_kind(files).where(F.col("kind") == "text")
    if charsets is None:
        return with_decoded(text_files).select("file_id", "charset", "lossy", "text")

    @F.pandas_udf("charset string, text string")
    def decode(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for decoded in read_in_turn(contents, lambda content: decode_first(content, charsets)):
            yield pd.DataFrame(decoded, columns=["charset", "text"])

    return text_files.select("file_id", decode("content").alias("d")).select("file_id", "d.charset", F.lit(False).alias("lossy"), "d.text")
