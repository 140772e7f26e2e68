"""Packing of tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. The next piece goes into
the open window it fills best; when it fits none and no further window may be
opened, the fullest one is emitted. What is still open at the end of all
partitions is packed once more, longest pieces first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace
from rankclean.llm.tokens import TokenIds

WINDOW = 1024
OPEN_WINDOWS = 64
#: Tokens of leftover pieces that one task packs.
LEFTOVER_TOKENS = 4_000_000
END_OF_DOCUMENT = np.array([0], "<u4").tobytes()
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, open boolean")


class OpenWindows:
    """Windows that still have room, at most ``limit`` of them."""

    def __init__(self, window: int, limit: int, first_id: int):
        self.window, self.limit, self.next_id = window, limit, first_id
        self.room: list[tuple[int, int]] = []      # (free tokens, sequence id), fullest first
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, piece: tuple) -> list[tuple]:
        """Put a piece (doc_id, start, length, ids, doc_tokens) in; return the pieces of a window that closes."""
        length, closed = piece[2], []
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            free, sequence = self.room.pop(at)
        else:
            if len(self.room) >= self.limit:
                closed = self.close(self.room.pop(0)[1], False)
            free, sequence = self.window, self.next_id
            self.next_id += 1
            self.pieces[sequence] = []
        self.pieces[sequence].append((*piece, sequence, self.window - free))
        if free > length:
            insort(self.room, (free - length, sequence))
        else:
            closed += self.close(sequence, False)
        return closed

    def close(self, sequence: int, still_open: bool) -> list[tuple]:
        return [(*piece, still_open) for piece in self.pieces.pop(sequence)]

    def rest(self) -> list[tuple]:
        return [row for _, sequence in self.room for row in self.close(sequence, True)]


def _first_id(step: int) -> int:
    """Sequence ids of each task and packing step have a range of their own."""
    return (TaskContext.get().partitionId() * 2 + step) << 32


def _table(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split()[0] for field in PIECES.split(", ")])


def pack_documents(docs: DataFrame, ranks_file: str, workspace: Workspace,
                   window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    A document is its token ids and a closing id 0; a null or empty text is
    the closing id alone. Documents longer than a window are cut into whole
    windows and a rest. Equal and repeated documents are packed like any
    others, other columns are ignored, and an empty table gives no rows.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in that sequence.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, windows = TokenIds(ranks_file), OpenWindows(window, open_windows, _first_id(0))
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = tokens.of_text(text or "") + END_OF_DOCUMENT
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    rows += windows.place((doc_id, start, len(piece) // 4, piece, total))
                if len(rows) > 10_000:
                    yield _table(rows)
                    rows = []
            yield _table(rows)
        yield _table(windows.rest())

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = OpenWindows(window, open_windows, _first_id(1))
        for batch in batches:
            pieces = batch[["doc_id", "start", "length", "ids", "doc_tokens"]].itertuples(index=False, name=None)
            yield _table([row for piece in pieces for row in windows.place(piece)])
        yield _table(windows.rest())

    first = workspace.store(docs.select("doc_id", "text").mapInPandas(pack, PIECES), "pieces")
    leftover = first.where("open")
    tokens = leftover.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    merged = (leftover.repartition(1 + tokens // LEFTOVER_TOKENS, "doc_id")
              .sortWithinPartitions(F.desc("length"), "doc_id", "start").mapInPandas(merge, PIECES))
    return first.where("not open").unionByName(merged).drop("open")
