"""How the tokens of two tokenizers correspond, over the same bytes of every document.

Two tokens overlap if they share a byte. Every token points to the farthest
token to the right that overlaps it; following two pointers at once, again and
again, leads each token to the last one of its group. Groups are the smallest
stretches of text after which both tokenizers start a new token.

Both tokenizers always start a new token at a blank that follows something other
than white space. Texts are cut there, and each distinct section is worked on once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace
from rankclean.llm.tokens import TokenIds, token_ranks

SPACE_BEFORE_BLANK = re.compile(r"\s ")
#: Characters of the documents that are worked on, and look up their counts, together.
CHUNK_CHARS = 1 << 22
#: Distinct sections a task remembers before it starts afresh.
REMEMBERED = 1 << 17
SUMMARY = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
STORED = f"chunk long, {SUMMARY}, pairs array<int>, links array<long>"


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the last B token in the group of every A and every B token, given where tokens end."""
    count = len(a_ends)
    reach = np.searchsorted(a_ends, b_ends)              # the A token that holds a B token's last byte
    own = np.arange(count, count + len(b_ends))
    pointer = np.concatenate([count + np.searchsorted(b_ends, a_ends), np.where(a_ends[reach] == b_ends, own, reach)])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    return pointer[:count] - count, pointer[count:] - count


class TokenizerPair:
    """Tokenizer A, byte-level, and tokenizer B, of word pieces, with the bytes of their tokens."""

    def __init__(self, ranks_file: str, piece_file: str):
        self.a = TokenIds(ranks_file, special=False)
        ranks = token_ranks(ranks_file)
        self.a_bytes = sorted(ranks, key=ranks.get)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes))
        self.blank = self.b.piece_to_id("▁")
        #: Ids as text, followed by a comma or by what ends their side of a group.
        self.a_text, self.b_text = ([f"{i}{mark}" for mark in (",", end) for i in range(len(table))]
                                    for table, end in ((self.a_bytes, "|"), (self.b_bytes, ";")))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a text that follows a blank, the blank included; none if a tokenizer changes its bytes."""
        a, b = self.a.ids(" " + text), self.b.encode(text) if text else [self.blank]
        same = (b"".join(map(self.a_bytes.__getitem__, a.tolist())) == b"".join(map(self.b_bytes.__getitem__, b))
                == (" " + text).encode())
        return (a.astype(np.int64), np.array(b, np.int64)) if same else None

    def encode_sections(self, sections: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All A ids, all B ids, and per section the tokens of each and whether its bytes are kept.

        Sections are encoded together, as both tokenizers part them anyway, unless white space ends one.
        """
        runs, run = [], []
        for section in sections:
            if not section or section[-1].isspace():
                runs += [run, [section]]
                run = []
            else:
                run.append(section)
                if len(run) == 200:
                    runs.append(run)
                    run = []
        found = []
        for run in filter(None, [*runs, run]):
            ids = self.encode(" ".join(run))
            if ids or len(run) == 1:
                found.append((run, ids))
            else:
                found += [([section], self.encode(section)) for section in run]
        nothing = np.zeros(0, np.int64)
        a, b, n_a, n_b, kept = [nothing], [nothing], [nothing], [nothing], []
        for run, ids in found:
            kept += [ids is not None] * len(run)
            ids = ids or (nothing, nothing)
            ends = np.cumsum([len(section.encode()) + 1 for section in run])
            for tokens, sizes, every, counts in zip(ids, (self.a_sizes, self.b_sizes), (a, b), (n_a, n_b)):
                every.append(tokens)
                counts.append(np.diff(np.searchsorted(np.cumsum(sizes[tokens]), ends, "right"), prepend=0))
        return *(np.concatenate(part) for part in (a, b, n_a, n_b)), np.array(kept, bool)


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... anew for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _picked(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of all entries of lists that start at ``starts``."""
    return np.repeat(starts, counts) + _spread(counts)


def _counted(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, in order, with how often each occurs."""
    keys, times = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, times


@dataclass
class Sections:
    """What is known of distinct sections; ``pairs`` and ``links`` are lists of all, one section after the other."""

    text: list[str]           # the groups, as a1,a2|b1;a3|b2
    sums: np.ndarray          # per section: whether its bytes are kept, A tokens, B tokens, groups, links
    n_pairs: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


def align_sections(sections: list[str], tokenizers: TokenizerPair) -> Sections:
    """Group the tokens of many sections at once."""
    a, b, n_a, n_b, kept = tokenizers.encode_sections(sections)
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    a_group, b_group = group_ends(a_ends, b_ends)
    owner = np.repeat(np.arange(len(sections)), n_b)          # the section of each B token, and so of each group

    # Groups as text: A's ids, then B's, for one group after the other.
    side = np.concatenate([a_group * 2, b_group * 2 + 1])
    order = np.argsort(side, kind="stable")
    last = np.append(np.diff(side[order]) != 0, True)
    in_a = order < len(a)
    parts = np.empty(len(order), object)
    for mine, ids, text in ((in_a, a[order[in_a]], tokenizers.a_text), (~in_a, b[order[~in_a] - len(a)], tokenizers.b_text)):
        parts[mine] = list(map(text.__getitem__, (ids + last[mine] * (len(text) // 2)).tolist()))
    parts = parts.tolist()
    edges = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    text = ["".join(parts[start:end])[:-1] for start, end in zip(edges, edges[1:])]

    # Links: every A id of a group with every B id of it.
    ga, ia, times_a = _counted(a_group, a, len(tokenizers.a_bytes))
    gb, ib, times_b = _counted(b_group, b, len(tokenizers.b_bytes))
    low, high = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right")
    left, right = np.repeat(np.arange(len(ga)), high - low), _picked(low, high - low)
    pairs, links, where = ia[left] * len(tokenizers.b_bytes) + ib[right], times_a[left] * times_b[right], owner[ga[left]]
    count = len(sections)
    groups = np.bincount(owner[np.unique(b_group)], minlength=count)
    n_links = np.zeros(count, np.int64)
    np.add.at(n_links, where, links)
    return Sections(text, np.stack([kept, n_a, n_b, groups, n_links], 1).astype(np.int64),
                    np.bincount(where, minlength=count), pairs, links)


class Numbers(dict):
    """Numbers each new key in turn."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class KnownSections:
    """Sections met so far, aligned once each."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.known = Sections([], np.zeros((0, 5), np.int64), *[np.zeros(0, np.int64)] * 3)

    def numbers(self, sections: list[str]) -> np.ndarray:
        before = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, sections), np.int64, len(sections))
        if len(self.number) > before:
            new, old = align_sections(list(islice(self.number, before, None)), self.tokenizers), self.known
            self.known = Sections(old.text + new.text, np.concatenate([old.sums, new.sums]),
                                  *[np.concatenate([getattr(old, name), getattr(new, name)]) for name in ("n_pairs", "pairs", "links")])
        return numbers


def sections_of(text: str) -> list[str]:
    """Parts of a text between the blanks that follow something other than white space; a blank precedes each part."""
    parts = text.split(" ")
    if parts[0] and not SPACE_BEFORE_BLANK.search(text):
        return parts
    out, open_part = [], []
    for part in parts:
        open_part.append(part)
        if part and not part[-1].isspace():
            out.append(" ".join(open_part))
            open_part = []
    return out + [" ".join(open_part)] if open_part else out


def _chunk(doc_ids: list[int], texts: list[str], known: KnownSections, number: int) -> pd.DataFrame:
    """Rows of some documents, and one without doc_id that counts the documents of each pair."""
    parts = [sections_of(text) if text else [] for text in texts]
    count = np.array([len(p) for p in parts])
    numbers = known.numbers([section for p in parts for section in p])
    table, doc = known.known, np.repeat(np.arange(len(texts)), count)
    broken = np.zeros(len(texts), bool)
    broken[doc[table.sums[numbers, 0] == 0]] = True
    numbers, doc = numbers[~broken[doc]], doc[~broken[doc]]
    edges = np.searchsorted(doc, np.arange(len(texts) + 1))
    n_a, n_b, n_groups, n_links = (np.diff(np.append(0, np.cumsum(column[numbers]))[edges]) for column in table.sums.T[1:])
    edges = edges.tolist()
    words = list(map(table.text.__getitem__, numbers.tolist()))
    digests = [hashlib.sha256(";".join(words[s:e]).encode()).hexdigest() if e > s else "" for s, e in zip(edges, edges[1:])]

    # Distinct pairs of each document: first its distinct sections, then their pairs.
    owner, section, times = _counted(doc, numbers, len(table.text) + 1)
    starts, n_pairs = np.cumsum(table.n_pairs) - table.n_pairs, table.n_pairs[section]
    at = _picked(starts[section], n_pairs)
    keys, back = np.unique((np.repeat(owner, n_pairs) << 32) + table.pairs[at], return_inverse=True)
    links = np.zeros(len(keys), np.int64)
    np.add.at(links, back, table.links[at] * np.repeat(times, n_pairs))
    pairs = (keys & 0xFFFFFFFF).astype(np.int32)
    cuts = np.searchsorted(keys >> 32, np.arange(1, len(texts)))
    distinct, n_docs = np.unique(pairs, return_counts=True)
    rows = pd.DataFrame({
        "chunk": number, "doc_id": pd.array(doc_ids, "Int64"), "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
        "n_links": n_links, "groups_sha256": digests, "pairs": np.split(pairs, cuts), "links": np.split(links, cuts)})
    totals = pd.DataFrame({"chunk": [number], "doc_id": pd.array([None], "Int64"), "n_a": [0], "n_b": [0], "n_groups": [0],
                           "n_links": [0], "groups_sha256": [None], "pairs": [distinct], "links": [n_docs.astype(np.int64)]})
    return pd.concat([rows, totals], ignore_index=True)


def _add_counts(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """For the documents of one chunk, sum up the counts of their links."""
    counts = counts.sort_values("pair")
    length = docs["pairs"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(docs)), length)
    pairs = np.concatenate([np.zeros(0, np.int64), *docs["pairs"]]).astype(np.int64)
    links = np.concatenate([np.zeros(0, np.int64), *docs["links"]]).astype(np.int64)
    at = np.searchsorted(counts["pair"].to_numpy(), pairs)
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    np.add.at(best, doc, links * counts["is_best"].to_numpy(np.int64)[at])
    np.add.at(total, doc, links * counts["n_docs"].to_numpy(np.int64)[at])
    return docs.drop(columns=["chunk", "pairs", "links"]).assign(n_best=best, count_sum=total)


def align_tokens(docs: DataFrame, ranks_file: str, piece_file: str, workspace: Workspace) -> DataFrame:
    """Align the tokens of two tokenizers over every text of ``docs`` (doc_id, text), each read after a blank.

    All A and B tokens of a group are linked. A pair of ids counts as many
    documents as link it anywhere. Null and empty texts, and texts whose bytes a
    tokenizer changes, have no tokens: all numbers are 0. Equal and repeated
    documents count each, other columns are ignored, and an empty table gives no rows.

    Returns per document doc_id, n_a, n_b (tokens), n_groups, n_links, n_best
    (links to a B id with the highest count of their A id), count_sum (the counts
    of all links) and groups_sha256 (of the groups in order, as ``a1,a2|b1;a3|b2``;
    empty without tokens).
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = KnownSections(TokenizerPair(ranks_file, piece_file))
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= CHUNK_CHARS:
                    yield _chunk(ids, texts, known, number)
                    ids, texts, size, number = [], [], 0, number + 1
                    if len(known.number) > REMEMBERED:
                        known.forget()
        if ids:
            yield _chunk(ids, texts, known, number)

    vocabulary = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    stored = workspace.store(docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(align, STORED), "aligned")
    asked = stored.where("doc_id is null").select(
        F.col("chunk").alias("asked_by"), F.explode(F.arrays_zip("pairs", "links")).alias("p")).select(
        "asked_by", F.col("p.pairs").alias("pair"), F.col("p.links").alias("n_docs"))
    counts = asked.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    # An A id has at most as many pairs as B has tokens, so these windows are bounded.
    of_id = Window.partitionBy(F.expr(f"pair div {vocabulary}"))
    counts = counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(of_id))
    answers = asked.select("asked_by", "pair").join(counts, "pair")
    return stored.where("doc_id is not null").groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInPandas(
        _add_counts, f"{SUMMARY}, n_best long, count_sum long")
