"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of half keys are computed for each document, each half
key out of a few minhashes. Every pair of a half key from the first collection
and one from the second is the key of a table. So ``HALVES`` squared tables cost the
minhashes of 2 x ``HALVES`` half keys only. Documents that share a table key are
candidates; links between them are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankclean.llm.components import connected_components
from rankclean.llm.storage import Workspace
from rankclean.llm.text_hashing import code_points, lower_ascii, mix, shingle_codes, word_codes

#: Half keys in each collection, and minhashes in each half key. Two sets of similarity 0.8
#: share no table with a chance of 0.0004, and two of similarity 0.3 share one with 0.08.
HALVES = 12
HASHES = 3
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 2 * HALVES * HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Documents that share a table key and at least so much of their sets are one family.
FAMILY_PERCENT = 25
#: Members of a family on either side of one comparison task, about.
BLOCK = 500
#: Buckets of the filter that keeps most documents without candidates from being shuffled; so many numbers are broadcast at most.
FILTER_BUCKETS = 1 << 20
SETS = "doc_id long, n_shingles long, set_key string, left array<long>, right array<long>"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct codes, in order, of a text's runs of ``words`` lower-case words."""
    return np.unique(shingle_codes(word_codes(lower_ascii(code_points(text or ""))), words))


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The minhashes of a set, folded to 2 x ``HALVES`` half keys."""
    lowest = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[at:at + 4096, None] * FACTORS).min(axis=0))
    return _folded(lowest.reshape(-1, HASHES)).astype(np.int64)


def _folded(rows: np.ndarray) -> np.ndarray:
    """One code for each row of codes."""
    codes = rows[:, 0]
    for k in range(1, rows.shape[1]):
        codes = mix(codes * FACTORS[0] + rows[:, k])
    return codes


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity and half keys of every document's shingle set."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                keys = half_keys(shingles)
                same = f"{len(shingles)}-{shingles.sum():x}-{mix(shingles).sum():x}"
                rows.append((doc_id, len(shingles), same, keys[:HALVES], keys[HALVES:]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "left", "right"])

    return docs.select("doc_id", "text").mapInPandas(measure, SETS)


def compared(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) of documents, with the sizes ``shared`` and ``total`` of the cut and union of their full sets."""

    @F.pandas_udf("shared long, total long")
    def overlap(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        out = []
        for x, y in zip(left, right):
            x, y = shingle_set(x, words), shingle_set(y, words)
            total = len(np.union1d(x, y))
            out.append((len(x) + len(y) - total, total))
        return pd.DataFrame(out, columns=["shared", "total"])

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", overlap("text_a", "text_b").alias("sizes")).select("a", "b", "sizes.*"))


def links_of_strays(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The links (a, b) that tie a family's strays to its other members.

    ``members`` has rep, family and component. Those outside their family's
    largest component are strays. They meet all members in blocks of bounded
    size, and only links come out.
    """
    sizes = members.groupBy("family", "component").count()
    families = sizes.groupBy("family").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("all"),
        F.max("count").alias("most")).where("most < all")
    at = members.join(families, "family").join(texts.withColumnRenamed("doc_id", "rep"), "rep").withColumns({
        "rows": F.ceil((F.col("all") - F.col("most")) / BLOCK), "columns": F.ceil(F.col("all") / BLOCK)})
    deal = lambda blocks: F.pmod(F.xxhash64("rep"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    kept = ["family", "rep", "component", "text"]
    strays = at.where("component <> largest").withColumn("i", deal("rows")).select(*kept, "i", every("columns").alias("j"))
    others = at.withColumn("j", deal("columns")).select(*kept, "j", every("rows").alias("i"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            own, sets = ([shingle_set(text, words) for text in side["text"]] for side in (left, right))
            sizes = np.array([len(x) for x in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            codes, places = np.unique(np.concatenate(sets), return_inverse=True)
            ids, components = right["rep"].to_numpy(), right["component"].to_numpy()
            for doc_id, component, codes_here in zip(left["rep"], left["component"], own):
                held = np.isin(codes, codes_here, assume_unique=True)
                shared = np.add.reduceat(held[places], starts, dtype=np.int64)
                close = 100 * shared >= percent * (len(codes_here) + sizes - shared)
                out += [(doc_id, other) for other in ids[close & (components != component)]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    by = ["family", "i", "j"]
    strays = strays.toDF(*strays.columns)   # columns of their own, as both sides come from one table
    return strays.groupBy(by).cogroup(others.groupBy(by)).applyInPandas(compare, "a long, b long")


def _shared_halves(same: DataFrame) -> DataFrame:
    """The half keys, left and right, that each ``rep`` has in common with another one.

    Documents that share a table key share both of its halves, so the keys of
    all other halves need not be formed.
    """
    halves = same.select("rep", F.posexplode(F.concat("halves.left", "halves.right")).alias("i", "half"))
    often = halves.groupBy("i", "half").count().where("count > 1").select("i", "half")
    of = lambda side: F.collect_list(F.when(side, F.struct("i", "half")))
    return halves.join(often, ["i", "half"]).groupBy("rep").agg(
        of(F.col("i") < HALVES).alias("left"), of(F.col("i") >= HALVES).alias("right"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``ids`` (doc_id).

    The ids' hash buckets, a table of bounded size, go to every task. So nearly
    all texts that are not asked for are left out before the join shuffles them.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BUCKETS)).alias("bucket")
    maybe = docs.select("doc_id", "text", bucket).join(F.broadcast(ids.select(bucket).distinct()), "bucket", "left_semi")
    return maybe.drop("bucket").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def near_duplicate_groups(docs: DataFrame, workspace: Workspace, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that near-duplicate links connect.

    A document's set holds its distinct runs of ``words`` lower-case words
    (its whole sequence, if shorter). Two documents are linked if their sets
    have ``percent`` of their union in common. Equal sets count as one
    document; a document without words is linked with none. Repeated ids with
    the same text are one document. Other columns are ignored, and an empty
    table gives no rows.

    Returns doc_id, n_shingles and component_id, the smallest id of its group.
    """
    sets = workspace.store(shingle_sets(docs, words), "sets")
    same = workspace.store(sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.min_by(F.struct("left", "right"), "doc_id").alias("halves")), "classes")
    live = workspace.store(_shared_halves(same), "halves")
    keys = (live.select("rep", F.explode("left").alias("x"), "right").select("rep", "x", F.explode("right").alias("y"))
            .select("rep", F.xxhash64("x", "y").alias("key")))
    shared = keys.groupBy("key").agg(F.min("rep").alias("a"), F.max("rep").alias("last")).where("a < last")
    # In each table's bucket, every member meets the smallest one.
    spokes = workspace.store(keys.join(shared.select("key", "a"), "key").where("rep > a")
                             .select("a", F.col("rep").alias("b")).distinct(), "spokes")
    texts = workspace.store(texts_of(docs, spokes.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), "texts")
    tried = workspace.store(compared(spokes, texts, words), "tried")
    close = tried.where(f"100 * shared >= {percent} * total").select("a", "b")
    groups = connected_components(close, workspace, "first")
    # Members that a bucket brought together but no link did may have links to each other all the same.
    families = connected_components(tried.where(f"100 * shared >= {FAMILY_PERCENT} * total"), workspace, "families")
    members = families.join(groups.withColumnRenamed("component", "group"), "id", "left").select(
        F.col("id").alias("rep"), F.col("component").alias("family"), F.coalesce("group", "id").alias("component"))
    more = workspace.store(links_of_strays(members, texts, words, percent), "more")
    groups = connected_components(close.union(more), workspace, "all")
    classes = same.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return sets.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
