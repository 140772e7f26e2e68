"""The tree of shared beginnings of conversations, from their sorted order.

Conversations are sorted by their turns, so those that share a beginning stand
side by side. A table of range minima over the turns that neighbours share
(the smallest over every stretch of 1, 2, 4, ... rows) lets each beginning find
its first and last row by binary search, on its own. Sorted blocks are worked on
in parallel; beginnings that reach over the edge of a block are summed up afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace

#: Turns of distinct conversations that one task sorts out; a block holds about as many.
BLOCK_TURNS = 1 << 18
TURN_BYTES = 16
NODES = ("code string, parent_code string, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, open boolean, parent_open boolean")
NO_CONVERSATION = np.iinfo(np.int64).max
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def with_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns as fixed-length codes in a row (``path``), with the words of each turn.

    ``code`` is the key of the tree's node where the conversation ends.
    """
    turn = "concat_ws(':', char_length(coalesce(t.role, '')), concat(coalesce(t.role, ''), coalesce(t.text, '')))"
    return conversations.select(
        "conv_id", F.expr(f"unhex(array_join(transform(turns, t -> md5({turn})), ''))").alias("path"),
        F.expr(r"transform(turns, t -> CAST(regexp_count(coalesce(t.text, ''), '[^ \\t-\\r]+') AS BIGINT))").alias("words"),
    ).withColumn("code", F.md5("path"))


class RangeMinima:
    """The smallest value of every stretch of 1, 2, 4, ... rows."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from row ``first`` to row ``last``, each included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out

    def extents(self, rows: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that share ``depth`` turns with ``rows``; value i is what rows i - 1 and i share."""
        first, last, count = rows.copy(), rows.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            step, minima = 1 << k, self.levels[k]
            on = last + step < count
            on[on] = minima[last[on] + 1] >= depth[on]
            last[on] += step
            back = first - step >= 0
            back[back] = minima[first[back] - step + 1] >= depth[back]
            first[back] -= step
        return first, last


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... anew for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _shared_turns(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each row shares with the row before it; 0 for the first."""
    common = np.minimum(lengths, np.concatenate([[0], lengths[:-1]]))
    starts = np.cumsum(lengths) - lengths
    step = _steps(common)
    here = np.repeat(starts, common) + step
    before = np.repeat(np.concatenate([[0], starts[:-1]]), common) + step
    shared = common.copy()
    differ = codes[here] != codes[before]
    np.minimum.at(shared, np.repeat(np.arange(len(lengths)), common)[differ], step[differ])
    return shared


def _prefix_codes(paths: list[bytes], rows: np.ndarray, depths: np.ndarray) -> list[str]:
    """The key of each row's first turns. Depths of a row rise one by one, so each turn is hashed once."""
    out, at, done, digest = [], -1, 0, None
    for row, depth in zip(rows.tolist(), depths.tolist()):
        if row != at:
            at, done, digest = row, 0, hashlib.md5(usedforsecurity=False)
        digest.update(paths[row][done * TURN_BYTES:depth * TURN_BYTES])
        done = depth
        out.append(digest.hexdigest())
    return out


def _total(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one sorted block. Rows that are not ``own`` are the neighbours beyond its edges."""
    block = block.sort_values("path", ignore_index=True)
    paths, own = block["path"].tolist(), block["own"].to_numpy(bool)
    lengths = np.array([len(path) // TURN_BYTES for path in paths])
    shared = _shared_turns(np.frombuffer(b"".join(paths), f"V{TURN_BYTES}"), lengths)
    words = np.concatenate([np.zeros(0, np.int64), *block["words"]]).astype(np.int64)
    so_far, starts = _total(words), np.cumsum(lengths) - lengths
    copies = np.where(own, block["copies"].to_numpy(), 0)
    conv_ids = np.where(own, block["conv_id"].to_numpy(), NO_CONVERSATION)

    def words_of(rows, depth):
        """Words of the first ``depth`` turns of ``rows``."""
        return so_far[starts[rows] + np.maximum(depth, 0)] - so_far[starts[rows]]

    every = np.arange(len(paths))
    all_words = words_of(every, lengths)
    in_copies, in_new = _total(copies * all_words), _total(np.where(own, all_words - words_of(every, shared), 0))
    convs, leaves = _total(copies), _total(own & (np.append(shared[1:], -1) < lengths))

    # Candidates: what a row does not share with the one before it; for the block's first row, all of it.
    lowest = shared + 1
    lowest[np.argmax(own)] = 0
    count = np.where(own, lengths - lowest + 1, 0)
    rows = np.repeat(every, count)
    depth = np.repeat(lowest, count) + _steps(count)
    minima, smallest_id = RangeMinima(shared), RangeMinima(conv_ids)
    first, last = minima.extents(rows, depth)
    starts_here = own[first]
    # A child begins at each row that shares exactly this depth with the row before it.
    span = len(paths) + 1
    begun = np.sort((shared * span + every)[own])
    children = np.searchsorted(begun, depth * span + last + 1) - np.searchsorted(begun, depth * span + first + 1)
    members, above = convs[last + 1] - convs[first], words_of(rows, depth - 1)
    distinct = in_new[last + 1] - in_new[first + 1] + np.where(starts_here, all_words[first] - above, 0)
    up_first, up_last = minima.extents(rows, np.maximum(depth - 1, 0))
    parent_open = ~(own[up_first] & own[up_last]) & (depth > 0)
    parent_id = pd.Series(smallest_id.over(up_first, up_last), dtype="Int64").mask(parent_open | (depth == 0))
    codes = _prefix_codes(paths, rows, depth)
    parents = _prefix_codes(paths, rows, np.maximum(depth - 1, 0))
    return pd.DataFrame({
        "code": codes, "parent_code": pd.Series(parents, dtype=object).mask(depth == 0, None), "depth": depth,
        "conv_id": smallest_id.over(first, last), "parent_conv_id": parent_id, "n_convs": members,
        "n_children": children + (starts_here & (lengths[first] > depth)), "n_leaves": leaves[last + 1] - leaves[first],
        "saved_tokens": in_copies[last + 1] - in_copies[first] - members * above - distinct,
        "open": ~(own[first] & own[last]), "parent_open": parent_open})


def prefix_tree(paths: DataFrame, workspace: Workspace, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``paths``, made by :func:`with_paths`.

    Conversations have conv_id and turns, an array of role and text; null roles
    and texts count as empty, and null turns must be given as an empty array.
    Equal conversations and repeated ids count as often as they stand there. The
    beginning without turns is the root, of which every conversation is a member,
    also one without turns. An empty table has no nodes.

    Returns one row per node: code (the key that also stands in ``paths`` for the
    conversations that end there), depth, conv_id (the smallest member),
    parent_conv_id, n_convs (members), n_children, n_leaves and saved_tokens
    (words of all but one copy of every turn below the node and in it). The turn
    codes of one conversation, 16 bytes each, must fit in a task's memory.
    """
    distinct = workspace.store(paths.groupBy("path").agg(
        F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("conv_id"), F.any_value("words").alias("words")), "distinct")
    turns = distinct.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    blocks = workspace.store(distinct.repartitionByRange(1 + turns // block_turns, "path")
                             .withColumn("block", F.spark_partition_id()), "blocks")
    # One row per block, so this window is small.
    in_order = Window.orderBy("block")
    edges = blocks.groupBy("block").agg(F.min_by(F.struct("path", "words"), "path").alias("first"),
                                        F.max_by(F.struct("path", "words"), "path").alias("last"))
    beyond = edges.select("block", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("rows"))
    beyond = beyond.select("block", F.explode("rows").alias("row")).where("row is not null").select(
        "block", "row.*", F.lit(0).cast("long").alias("copies"), F.lit(0).cast("long").alias("conv_id"), F.lit(False).alias("own"))
    found = workspace.store(blocks.withColumn("own", F.lit(True)).unionByName(beyond)
                            .groupBy("block").applyInPandas(lambda block: block_nodes(block), NODES), "found")
    # Nodes over an edge: a few for each block. Their parts are summed up, and nodes below them look up their smallest member.
    joined = workspace.store(found.where("open").groupBy("code", "parent_code", "depth", "parent_open").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in SUMS]), "joined")
    nodes = found.where("not open").drop("open").unionByName(joined)
    parents = joined.select(F.col("code").alias("parent_code"), F.col("conv_id").alias("_parent"))
    looked_up = nodes.where("parent_open").join(parents, "parent_code").withColumn("parent_conv_id", F.col("_parent"))
    columns = ["code", "depth", "conv_id", "parent_conv_id", *SUMS]
    return nodes.where("not parent_open").select(columns).unionByName(looked_up.select(columns))
