"""The training-data operators against brute-force versions, exact round trips and held-out answers.

All texts are made up for the tests. Each table holds odd rows: nulls, empty
texts, repeated rows, and columns whose names the operators use themselves.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rankclean.llm import (collision_search, licenses, line_dedup, mixing, near_duplicates, packing, page_text, pivot_search,
                           quality, sharding)

WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture(scope="module")
def page_model():
    return page_text.PageModel()


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, size int, key int")


def varied_texts(seed=1):
    """Texts with exact copies, near copies and odd ones."""
    rng = random.Random(seed)
    out = [None, "", "   ", "one", "one", "a b"]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([12, 60, 150]))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            out.append(" ".join(copy))
    return out


def components(sets, percent):
    """Smallest id reachable over links, by brute force."""
    label = list(range(len(sets)))
    for _ in sets:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_equal_brute_force(spark, workspace):
    texts = varied_texts()
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set() for w in words]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts), workspace, words=2).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == components(sets, 80)


def test_strays_find_links_outside_their_bucket_centre(spark):
    members = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 1, 3)], "rep long, family long, component long")
    texts = spark.createDataFrame([(1, "a b c d"), (2, "e f g h i"), (3, "e f g h i j")], "doc_id long, text string")
    assert near_duplicates.links_of_strays(members, texts, 1, 80).collect() == [(3, 2)]


def test_repeated_lines_equal_brute_force(spark, workspace):
    unspaced = ["これは空白のない段落です。", "这是一个没有空格的段落。"]
    short = ["a b c d", "d c b a e", "a b c", "a b c d", "\t", "\t", *unspaced, "B a", *unspaced]
    lines = [t for t in varied_texts(3) if t] + short
    docs = [None, "", *("\n".join(lines[k:k + 4]) for k in range(0, len(lines), 3))]
    places = [(i, n, set(line.lower().split())) for i, d in enumerate(docs) if d for n, line in enumerate(d.split("\n"))]
    places = [p for p in places if p[2]]
    expected = {(i, n) for k, (i, n, x) in enumerate(places) if any(100 * len(x & y) >= 80 * len(x | y) for _, _, y in places[:k])}
    assert expected and {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(table(spark, docs), workspace).collect()} == expected
    cleaned = line_dedup.drop_repeated_lines(table(spark, docs), workspace.__class__(spark, "tests")).orderBy("doc_id").collect()
    assert cleaned[0].text is None and cleaned[1].text == "" and cleaned[2].text == "   \none\na b"
    assert sum(r.n_removed for r in cleaned) == len(expected)


def test_shards_are_even_and_gapless(spark, workspace):
    texts = varied_texts(5) + ["same text here"] * 900 + [f"text {k} " * (k % 40) for k in range(900)]
    rows = sharding.shard_documents(table(spark, texts), workspace).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    assert (rows["size"] == [len((texts[i] or "").encode()) + 1 for i in rows["doc_id"]]).all()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_packing_gives_back_every_id(spark, workspace):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = varied_texts(7) + ["long text, " * 3000, "two  blanks   \n here ", "é ü <|endoftext|> x"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(table(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), workspace).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = whole.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == ids and (pieces["doc_tokens"] == len(ids)).all()
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 1024


def test_license_places_labels_and_expressions(spark):
    texts = [None, "", "Released under the MIT License, under the mit license.", "CC BY-NC 4.0", "limit licenses",
             "x\nSPDX-License-Identifier: (GPL-3.0-only WITH Classpath-exception-2.0) AND MIT\nmore", "GNU General Public License"]
    rows = licenses.scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:5]] == [
        (0, 0, None, None, ""), (0, 0, None, None, ""), (9, 2, 1, 5, "mit"), (5, 1, 0, 0, "cc-by-nc"), (2, 0, None, None, "")]
    assert [r.labels for r in rows[5:]] == ["gpl,mit", "gpl"] and rows[5].score == pytest.approx(0.35)


@pytest.mark.parametrize("text, labels, restriction", [
    ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 0.1),
    ("(MIT OR GPL-2.0-or-later) AND Apache-2.0 and so on", {"mit", "gpl", "apache-2"}, 0.15),
    ("MIT and see the file", {"mit"}, 0.1), ("ISC OR LicenseRef-Own.", {"isc", "licenseref-own"}, 0.6),
    ("GPL-2.0 WITH Classpath-exception-2.0 with it", {"gpl"}, 0.35), ("MIT AND", {"mit"}, 0.1), ("(MIT", {"mit"}, 0.1)])
def test_license_expressions(text, labels, restriction):
    assert licenses.evaluate_expression(text)[1:] == (labels, restriction)
    assert licenses.evaluate_expression(")") is None and licenses.evaluate_expression("see the file") is None


def test_quality_tells_held_out_repetition_apart(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    poor = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + " " for _ in range(4)).replace(" ", " ") + "zz " * 30
    docs = table(spark, [None, ""] + [good() if k % 2 else poor() for k in range(400)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(2, 300)] + [(300, None)], "doc_id long, quality int")
    model = quality.train_on_labels(docs, labels)
    rows = docs.select("doc_id", quality.quality_score(model).alias("score")).where("doc_id > 300").collect()
    assert np.mean([(r.score >= quality.GOOD) == r.doc_id % 2 for r in rows]) > 0.95
    assert quality.train([], np.zeros(0)).score(None) == pytest.approx(0.5)


def test_mixture_meets_targets(spark, workspace):
    texts = [None] + [" ".join(random.Random(k).choices(WORDS, k=30)) + (" vile" if k % 4 == 0 else "") for k in range(1, 400)]
    labelled = spark.createDataFrame([(k, "bad" if k % 4 == 0 else "fine") for k in range(1, 400)], "doc_id long, domain string")
    rows = mixing.mix_to_targets(table(spark, texts), labelled, {"fine": 0.9, "bad": 0.1}, workspace).toPandas()
    total = {d: (rows["tokens"] * rows["rate"] * rows[f"percent_{d}"]).sum() for d in ("fine", "bad")}
    assert total["bad"] / sum(total.values()) == pytest.approx(0.1, abs=0.01)
    assert rows.loc[rows["doc_id"] % 4 != 0, "rate"].mean() > 0.95


def test_vector_searches(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    x[7] = x[8]
    odd = [(600, None), (601, []), (602, [None] * 16), (603, [float("nan")] * 16), (604, [0.0] * 16)]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in collision_search.nearest_vectors(vectors, k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & set([k for k in np.argsort(-(x @ x[q])) if k != q][:10])) / 10 for q in range(0, 600, 20)]
    assert set(found) == set(range(0, 600, 20)) and np.mean(hits) >= 0.9
    whole = np.vstack([np.floor(256 * x), np.full((4, 16), np.nan), np.zeros((1, 16))])
    exact = [(q, rank, k, int(whole[k] @ whole[q])) for q in range(0, 600, 50) for rank, k in enumerate(
        sorted((k for k in [*range(600), 604] if k != q), key=lambda k: (-(whole[k] @ whole[q]), k))[:5], 1)]
    rows = [tuple(r) for r in pivot_search.largest_products(vectors).orderBy("query_id", "rank").collect()]
    assert [r for r in rows if r[0] < 600] == exact


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav><ul><li><a href="#">Home</a></li><li><a href="#">News</a></li></ul></nav>'
            '<div class="post-content"><h1>A title</h1><p>First &amp; long enough paragraph, with <b>bold\n words</b>.'
            '<p>Second one.</div><div class="comments"><p>I agree.</p></div><footer>&copy; us</footer>')
    rows = page_text.extract_main_text(spark.createDataFrame(
        [(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")).orderBy("page_id").collect()
    assert rows[0].text == "A title\nFirst & long enough paragraph, with bold words.\nSecond one."
    assert [(r.text, r.n_chars) for r in rows[1:]] == [("", 0), ("", 0)]


@pytest.mark.parametrize("page, text", [
    ('<html><body><form method="post" action="./" id="form1"><input type="hidden" value="x"><div class="menu"><ul><li><a href="#">Home'
     '</a></li></ul></div><div class="content"><h1>A title</h1><p>{0}</p><select><option>1</select><p>{1}</p></div></form></body></html>',
     "A title\n{0}\n{1}"),
    ('<html><body><form action="/find"><input><div class="content"><p>{0}</p><svg class="icon"/><p>{1}</p></div></body></html>', "{0}\n{1}"),
    ("<html><body>{0}<br>{1}</body></html>", "{0} {1}"),
    ("<html><body><h1>A title</h1><p>{0}</p>{1}<p>{0}</p></body></html>", "A title\n{0}\n{1}\n{0}"),
    ("{0} <b>{1}</b>", "{0} {1}")])
def test_main_text_in_forms_and_straight_in_the_body(page_model, page, text):
    parts = ("The river rose again in the night, and by morning the lower road was under water.",
             "Nobody was hurt, but the bridge stays closed until the engineers have looked at it.")
    assert page_model.extract([page.format(*parts)]) == [text.format(*parts)]


def test_empty_tables(spark, workspace):
    docs = table(spark, ["x"]).where("false")
    assert near_duplicates.near_duplicate_groups(docs, workspace).count() == 0
    assert sharding.shard_documents(docs, workspace.__class__(spark, "tests")).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs, workspace.__class__(spark, "tests")).count() == 0
    labelled = docs.select("doc_id", F.lit("a").alias("domain"))
    assert mixing.mix_to_targets(docs, labelled, {"a": 1.0}, workspace.__class__(spark, "tests")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert pivot_search.largest_products(vectors).count() == collision_search.nearest_vectors(vectors).count() == 0


def test_texts_with_the_same_id_keep_their_own_lines(spark, workspace):
    rows = [(1, "a b c\nonly here", 7), (1, "d e f\na b c", 8), (1, "a b c\nonly here", 9), (2, "only here\nnew words\nd e f", 1), (2, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone int")
    found = line_dedup.drop_repeated_lines(docs, workspace.__class__(spark, "same_ids"))
    texts = {r._gone: r.text for r in found.collect()}
    assert found.columns == ["doc_id", "text", "_gone", "n_lines", "n_removed"]
    assert texts[7] == texts[9] and texts[1] == "new words" and texts[2] is None
    assert sorted(line for k in (7, 8) for line in texts[k].split("\n") if line) == ["a b c", "d e f", "only here"]
