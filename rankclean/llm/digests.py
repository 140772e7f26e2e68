"""Digests of ordered id lists of any length, without ever holding a whole list."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids whose bits above these agree are joined to one piece of text before the shuffle by key.
PIECE_BITS = 16


def id_list_digests(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """The SHA-256 (lowercase hex) of each key's ids: decimal, in ascending order, joined by commas.

    Pieces of neighbouring ids are put together in parallel, and a key's digest
    then reads its pieces as a stream, so a key may hold any share of all rows.
    Rows with a null key or id are ignored.
    """
    pieces = rows.where(F.col(key).isNotNull() & F.col(id_column).isNotNull()).groupBy(
        F.col(key).cast("string").alias("key"), F.shiftright(id_column, PIECE_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(id_column)), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for key_value, ids in zip(batch["key"].tolist(), batch["ids"].tolist()):
                if key_value == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key_value, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[key, "sha256"])

    return pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids").mapInPandas(
        digest, f"`{key}` string, sha256 string")
