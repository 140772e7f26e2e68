"""Shared passages against a plain search for every window of every item. All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from rankclean.llm import decontamination
from rankclean.llm.storage import Workspace

RARE = [f"w{k}" for k in range(50)]
FEW = ["a", "b", "C", "é", "É", "dd", "7"]


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[start:start + size]), set()).add(item_id)
    rows = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in range(1, 11):
            for start in range(len(words) - size + 1):
                owners = windows.get(tuple(words[start:start + size]), set())
                found |= owners
                hit |= set(range(start, start + size)) if owners else set()
        rows.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(rows)


def found(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, codes int, at string")
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, code int")
    rows = decontamination.shared_passages(docs, items, Workspace(spark, "decontamination_tests"))
    return sorted(tuple(r) for r in rows.select("doc_id", "n_words", decontamination.covered_words(), "items").collect())


def test_passages_equal_plain_search(spark):
    rng = random.Random(3)

    def text(size, words):
        return "".join(rng.choice(words) + rng.choice([" ", ". ", "-", "\x00", "\n"]) for _ in range(size))

    items = [(0, text(30, RARE)), (1, text(12, RARE)), (2, "a b c"), (3, None), (4, "..."), (5, "a " * 40), (6, text(25, FEW)),
             (7, text(9, RARE)), (None, text(15, RARE))]
    items += [items[1], (8, items[0][1])]
    docs = [(k, text(rng.choice([0, 3, 9, 10, 11, 80]), FEW)) for k in range(30)]
    docs += [(100, None), (101, ""), (102, "a " * 200), (103, f"x {items[0][1]} y"), (104, items[0][1][20:] + items[1][1].upper()),
             (105, items[7][1]), (106, "." + items[1][1]), (107, items[8][1])]
    docs += [(200 + k, " ".join(rng.choice([text(8, RARE), items[0][1][:rng.randint(20, 90)], items[1][1]]) for _ in range(6)))
             for k in range(30)]
    assert found(spark, docs, items) == plain_search(docs, items)


def test_long_text_and_empty_tables(spark):
    rng = random.Random(4)
    passage = " ".join(rng.choice(RARE) for _ in range(10))
    long = " ".join(f"u{k}" for k in range(300_000))
    docs, items = [(1, f"{long} {passage} {long}"), (1, "another text")], [(5, passage)]
    assert found(spark, docs, items) == [(1, 2, 0, []), (1, 600_010, 10, ["5"])]


def test_no_items_and_no_documents(spark):
    docs, items = [(1, "one two"), (1, "one two")], [(5, "one")]
    assert found(spark, docs, []) == [(1, 2, 0, [])]
    assert found(spark, [], items) == []
