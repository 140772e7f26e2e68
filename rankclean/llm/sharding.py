"""Sharding by sampled splitters: shards of nearly equal bytes, each a range of one key.

The key is a hash of the text, then the document id, so equal texts lie next
to each other. A size-weighted sample of keys gives the boundaries of many
small ranges. Ranges that turn out overfull are sampled again and subdivided.
Runs of neighbouring ranges then form the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace

#: Ranges for each shard; a shard's size is off by about half a range at either end.
RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
#: A range of more than so many times the mean size is subdivided.
OVERFULL = 2.0
ROUNDS = 3
#: A cut moves by up to this share of a shard to keep equal texts together.
SLACK = 0.01


def _as_key(text_key: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Keys as complex numbers, which numpy sorts by the real and then the imaginary part."""
    return np.asarray(text_key, float) + 1j * np.asarray(doc_id, float)


def _range_of(splitters: np.ndarray) -> Column:
    """The number of the range that a row's key lies in."""

    @F.pandas_udf("int")
    def search(text_key: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _as_key(text_key, doc_id), "right").astype("int32"))

    return search("text_key", "doc_id")


def _sample(rows: DataFrame, step: float, seed: int) -> pd.DataFrame:
    """Keys drawn with a chance of size / ``step``, at most 1; each stands for the larger of the two."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return (rows.where(draw * step < F.col("size"))
            .select("text_key", "doc_id", F.greatest("size", F.lit(step)).alias("weight")).toPandas())


def _quantiles(sample: pd.DataFrame, width: float) -> np.ndarray:
    """Boundaries that part the sample into ranges of about ``width`` bytes."""
    keys, weight = _as_key(sample["text_key"], sample["doc_id"]), sample["weight"].to_numpy(float)
    order = np.argsort(keys)
    filled = np.floor(np.cumsum(weight[order]) / width)
    return keys[order][1:][np.diff(filled) > 0]


def _shard_of_ranges(totals: pd.DataFrame, splitters: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each range: cuts as near to equal sizes as the ranges allow."""
    before = np.concatenate([[0], np.cumsum(totals["bytes"].to_numpy(float))])
    share = before[-1] / shards
    # A boundary parts equal texts if the range's last key and the next one's first have the same text.
    last, first = totals["last_text"].to_numpy(float), totals["first_text"].to_numpy(float)
    parts_texts = np.concatenate([[False], last[:-1] == first[1:], [False]])
    shard = np.zeros(len(totals), int)
    for k in range(1, shards):
        off = np.abs(before - k * share)
        whole = np.where(parts_texts, np.inf, off)
        cut = whole.argmin() if whole.min() <= SLACK * share else off.argmin()
        shard[cut:] = k
    return shard


def shard_documents(docs: DataFrame, workspace: Workspace, shards: int = 8) -> DataFrame:
    """Deal every document of ``docs`` (doc_id, text) into ``shards`` shards of nearly equal bytes.

    A document's size is the bytes of its UTF-8 text (null: none) plus 1.
    Equal texts share a shard unless their group is too large for it. Rows
    that repeat a document id and text stay side by side. Other columns are
    ignored, and an empty table gives no rows.

    Returns doc_id, size, text_crc32, shard (from 0) and slot, the place in
    the shard (from 0, without gaps).
    """
    rows = workspace.store(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        # 53 bits, which a double holds exactly
        F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 11).alias("text_key")), "sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    width = max(total / (shards * RANGES_PER_SHARD), 1.0)
    splitters = _quantiles(_sample(rows, width / SAMPLES_PER_RANGE, 0), width)
    for seed in range(1, ROUNDS + 1):
        ranged = rows.withColumn("range", _range_of(splitters))
        totals = (ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("text_key").alias("first_text"),
            F.max("text_key").alias("last_text")).orderBy("range").toPandas())
        overfull = totals.loc[(totals["bytes"] > OVERFULL * width) & (totals["rows"] > 1), "range"].tolist()
        if not overfull or seed == ROUNDS:
            break
        finer = _sample(ranged.where(F.col("range").isin(overfull)), width / SAMPLES_PER_RANGE / 4, seed)
        splitters = np.unique(np.concatenate([splitters, _quantiles(finer, width / 2)]))
    shard = _shard_of_ranges(totals, splitters, shards)
    by_shard = totals["rows"].groupby(shard).cumsum() - totals["rows"]
    layout = {int(r): (int(s), int(b)) for r, s, b in zip(totals["range"], shard, by_shard)}

    @F.pandas_udf("shard int, before long")
    def placed(number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([layout[r] for r in number], columns=["shard", "before"])

    in_range = Window.partitionBy("range").orderBy("text_key", "doc_id", "text_crc32")
    return (ranged.withColumn("place", F.row_number().over(in_range) - 1).withColumn("at", placed("range"))
            .select("doc_id", "size", "text_crc32", "at.shard",
                    (F.col("at.before") + F.col("place")).cast("long").alias("slot")))
