"""The tree of shared beginnings against one built turn by turn. All conversations are made up for the tests."""

import hashlib
import random
import re

import pytest

from rankclean.llm import digests, prefix_tree
from rankclean.llm.storage import Workspace

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, path string"


def plain_tree(conversations):
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        rows.append((len(node), min(ids), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]),
                     sum(not children[n] for n in below), saved))
    return sorted(rows)


def tree(spark, conversations, block_turns):
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in conversations], SCHEMA)
    nodes = prefix_tree.prefix_tree(prefix_tree.with_paths(table), Workspace(spark, "tree_tests"), block_turns).collect()
    assert len({n.code for n in nodes}) == len(nodes)
    return sorted((n.depth, n.conv_id, -1 if n.parent_conv_id is None else n.parent_conv_id, n.n_convs, n.n_children,
                   n.n_leaves, n.saved_tokens) for n in nodes)


def varied_conversations(seed, count=150):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "", None]), rng.choice(["a b", " a\tb ", "", None, "c"]))
    starts = [[turn() for _ in range(5)] for _ in range(3)]
    out = [(k, rng.choice(starts)[:rng.randint(0, 5)] + [turn() for _ in range(rng.randint(0, 3))]) for k in range(1, count)]
    return out + [(900 + k, starts[0]) for k in range(40)] + [(7, starts[1])]


@pytest.mark.parametrize("block_turns", [3, 40, 1000])
def test_tree_equals_plain_tree(spark, block_turns):
    for seed in range(2):
        conversations = varied_conversations(seed)
        assert tree(spark, conversations, block_turns) == plain_tree(conversations)


def test_long_empty_and_missing_conversations(spark):
    assert tree(spark, [], 10) == []
    assert tree(spark, [(4, []), (2, [])], 10) == [(0, 2, -1, 2, 0, 1, 0)]
    long = [("user", str(k % 7)) for k in range(20_000)]
    nodes = tree(spark, [(1, long), (2, long[:-1]), (3, [("user", "a " * 500_000)])], 10_000)
    assert len(nodes) == 20_002
    assert nodes[0] == (0, 1, -1, 3, 2, 2, 19_999)


def test_digests_read_ids_in_order(spark):
    rows = [("a", i) for i in range(0, 1_000_000, 7919)] + [("b", -5), ("b", 70_000), ("b", 3), (None, 1), ("c", None)]
    table = spark.createDataFrame(rows, "name string, number long").repartition(5)
    got = {r.name: r.sha256 for r in digests.id_list_digests(table, "name", "number").collect()}
    expected = {"a": ",".join(str(i) for i in range(0, 1_000_000, 7919)), "b": "-5,3,70000"}
    assert got == {name: hashlib.sha256(ids.encode()).hexdigest() for name, ids in expected.items()}
