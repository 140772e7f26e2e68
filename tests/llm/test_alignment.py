"""Token groups and their counts against a walk over both tokenizers' whole output. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rankclean.llm import alignment, packing, tokens
from rankclean.llm.storage import Workspace

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_bytes = {number: token for token, number in tokens.token_ranks(RANKS).items()}

    def groups(text):
        """Groups of both sides' ids, by walking to each place where both end."""
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(b_parts) != (" " + text).encode():
            return []
        out, left, right, i, j, start_i, start_j = [], 0, 0, 0, 0, 0, 0
        while i < len(a_ids) or j < len(b_ids):
            if left <= right and i < len(a_ids):
                left, i = left + len(a_bytes[a_ids[i]]), i + 1
            else:
                right, j = right + len(b_parts[j]), j + 1
            if left == right:
                out.append((a_ids[start_i:i], b_ids[start_j:j]))
                start_i, start_j = i, j
        return out

    return groups


def expected(docs, groups):
    found = [groups(text) for _, text in docs]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in found]
    counts = Counter(pair for doc in links for pair in doc)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for (doc_id, _), g, doc in zip(docs, found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(doc.values()),
                     hashlib.sha256(text.encode()).hexdigest() if g else "",
                     sum(n for (x, y), n in doc.items() if counts[x, y] == best[x]), sum(n * counts[p] for p, n in doc.items())))
    return sorted(rows)


def aligned(spark, docs):
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, chunk int, pairs int").repartition(3)
    return sorted(tuple(r) for r in alignment.align_tokens(table, RANKS, PIECES, Workspace(spark, "alignment_tests")).collect())


def test_alignment_equals_plain_walk(spark, plain, monkeypatch):
    rng = random.Random(5)
    parts = ["the", "étude", "naïve", "中文字", "x1", "it's", " ", "  ", "\n", "\t", "　", "\x85", "\x1c", "🙂🙃", "...", "▁", "<s>",
             "<|endoftext|>", "<0x41>", "uncharacteristically", "é", "\x00"]
    docs = [(k, "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60)))) for k in range(300)]
    docs = [(k, text.replace("▁", "") if k % 3 else text) for k, text in docs]
    docs += [(400, None), (401, ""), (402, " "), (403, "  "), (404, "same text"), (405, "same text"), (405, "same text"),
             (406, "🙂" * 500), (407, "the " * 20_000)]
    assert aligned(spark, docs) == expected(docs, plain)


def test_empty_table(spark):
    assert aligned(spark, []) == []


def test_many_blanks(spark):
    docs = [(1, " " * 1_000_000 + "a")]
    (row,) = aligned(spark, docs)
    assert row[0] == 1 and row[1] == 1_000_001
    pieces = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), RANKS, Workspace(spark, "blanks"))
    ids = b"".join(p.ids for p in pieces.orderBy("start").collect())
    assert len(np.frombuffer(ids, "<u4")) == 1_000_001
