"""Passages that training documents share with benchmark items, found by winnowed word fingerprints.

Of every ten consecutive words, the smallest hash of five of them is kept (the
leftmost, where several are equal). Two texts that share ten words in a row
therefore keep the same five of them, so joining the kept hashes misses no shared
passage. Each hit is extended over the words around it, which tells how far the
passage reaches. Everything is a Spark SQL expression over one text at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace

#: Shared words in a row that make a document contaminated.
PASSAGE = 10
#: Words of one hash. A stretch of PASSAGE words holds MARGIN + 1 of them.
GRAM = 5
MARGIN = PASSAGE - GRAM
#: What parts words: every ASCII character that is neither a letter nor a digit.
BREAKS = r"[\x00-/:-@\[-`{-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_grams(texts: DataFrame, edge: int) -> DataFrame:
    """Add a hash for each word (``codes``), for GRAM words in a row (``grams``), and the smallest of each window (``least``).

    A-Z are read as a-z. In ``padded``, ``edge`` stands for the words beyond either end of the text. Each of these
    columns is read more than once, or Spark would work it out again for every element of the next.
    """
    words = texts.withColumn("words", F.split(F.coalesce("text", F.lit("")), BREAKS))
    # Only the first and the last part of a split text can be empty.
    first = "CAST(words[0] = '' AS INT)"
    last = "CAST(size(words) > 1 AND words[size(words) - 1] = '' AS INT)"
    # lower() is far faster than translate(), but also changes letters outside A-Z.
    code = (f"xxhash64(IF(char_length(word) = octet_length(word), lower(word), translate(word, '{UPPER}', '{LOWER}')))")
    codes = F.expr(f"transform(slice(words, 1 + {first}, size(words) - {first} - {last}), word -> {code})")
    margin = f"array_repeat(CAST({edge} AS BIGINT), {MARGIN})"

    def joined(function: str, values: str, others: int) -> Column:
        following = ", ".join(f"get({values}, i + {k})" for k in range(1, others + 1))
        return F.expr(f"transform({values}, (x, i) -> {function}(x, {following}))")

    return (words.withColumn("codes", codes).drop("words")
            .withColumns({"grams": joined("xxhash64", "codes", GRAM - 1), "padded": F.expr(f"concat({margin}, codes, {margin})")})
            .withColumn("least", joined("least", "grams", MARGIN)))


def _fingerprints(short: list[int]) -> str:
    """SQL for the fingerprints of a text: ``code``, its place ``at``, and the hashes of the words ``around`` it.

    ``short`` lists the lengths of items below PASSAGE words; every stretch of such a length is a fingerprint too.
    """
    # A window's choice is new if it differs from the one before, or if that one has just left the window.
    is_new = "p = 0 OR get(least, p) <> get(least, p - 1) OR get(grams, p - 1) = get(least, p - 1)"
    place = f"p + CAST(array_position(slice(grams, p + 1, {MARGIN + 1}), get(least, p)) AS INT) - 1"
    kept = (f"transform(transform(filter(IF(size(codes) >= {PASSAGE}, sequence(0, size(codes) - {PASSAGE}), array()), "
            f"p -> {is_new}), p -> {place}), q -> named_struct('code', get(grams, q), 'at', q, "
            f"'around', slice(padded, q + 1, {PASSAGE + MARGIN})))")
    whole = [f"transform(IF(size(codes) >= {n}, sequence(0, size(codes) - {n}), array()), q -> named_struct("
             f"'code', xxhash64({n}, slice(codes, q + 1, {n})), 'at', q, 'around', slice(codes, q + 1, {n})))" for n in short]
    return f"concat({', '.join([kept, *whole])})"


def _benchmark_fingerprints(benchmark: DataFrame, workspace: Workspace) -> tuple[DataFrame, list[int]]:
    """The benchmark's fingerprints, each once with all items that hold it, and the lengths of its short items."""
    items = workspace.store(_with_grams(benchmark.select(F.col("item_id").cast("string"), "text"), 1), "items")
    lengths = items.select(F.size("codes").alias("n")).where(f"n between 1 and {PASSAGE - 1}").distinct()
    short = sorted(row.n for row in lengths.collect())
    # Only an item's own length makes a short window of it.
    found = items.select("item_id", F.size("codes").alias("n"), F.expr(f"inline_outer({_fingerprints(short)})"))
    windows = found.where(f"at is not null and (size(around) = n or size(around) = {PASSAGE + MARGIN})")
    return windows.groupBy("code", F.col("around").alias("item_words")).agg(F.collect_set("item_id").alias("items")), short


def _shared_span() -> Column:
    """First word and end of the passage around a hit, or null if it is shorter than a window."""
    same = "zip_with(around, item_words, (a, b) -> a = b)"
    before = f"coalesce(nullif(array_position(reverse(slice(same, 1, {MARGIN})), false), 0) - 1, {MARGIN})"
    after = f"coalesce(nullif(array_position(slice(same, {PASSAGE + 1}, {MARGIN}), false), 0) - 1, {MARGIN})"
    long = (f"CASE WHEN NOT array_contains(slice(same, {MARGIN + 1}, {GRAM}), false) AND before + after >= {MARGIN} "
            f"THEN named_struct('start', at - before, 'stop', at + {GRAM} + after) END")
    short = "CASE WHEN NOT array_contains(same, false) THEN named_struct('start', at, 'stop', at + size(around)) END"

    def let(value: str, name: str, body: str) -> str:
        return f"transform(array({value}), {name} -> {body})[0]"

    reach = let(f"CAST({before} AS INT)", "before", let(f"CAST({after} AS INT)", "after", long))
    return F.expr(let(same, "same", f"IF(size(around) = {PASSAGE + MARGIN}, {reach}, {short})"))


def shared_passages(docs: DataFrame, benchmark: DataFrame, workspace: Workspace) -> DataFrame:
    """Find what every document of ``docs`` (doc_id, text) shares with the items of ``benchmark`` (item_id, text).

    A document is hit where it repeats PASSAGE consecutive words of an item, or a
    whole item that has fewer. Words are runs of letters, digits and characters
    outside ASCII, and A-Z count as a-z.

    Returns doc_id, n_words, spans (the shared stretches as start and stop, in
    words from 0, in order; they may overlap) and items (the ids, as strings, of
    the items shared with). Null and empty texts have no words and no spans. Equal
    rows give one row; different texts under one doc_id give one each. Items
    without an id count for the spans only. Without items nothing is hit, and an
    empty table of documents gives no rows. Other columns are ignored.
    """
    prints, short = _benchmark_fingerprints(benchmark, workspace)
    prints = workspace.store(prints, "benchmark_fingerprints")
    # Each document also has one row without a place, so that those without hits stay; its code meets nothing.
    own = "array(named_struct('code', text_id, 'at', CAST(NULL AS INT), 'around', CAST(NULL AS ARRAY<BIGINT>)))"
    rows = _with_grams(docs.select("doc_id", "text"), 0).select(
        "doc_id", F.xxhash64("text", F.lit(0)).alias("text_id"), F.size("codes").cast("long").alias("n_words"),
        F.expr(_fingerprints(short)).alias("kept"))
    rows = rows.select("doc_id", "text_id", "n_words", F.expr(f"inline_outer(concat({own}, kept))"))
    met = rows.join(prints, "code", "left").where("at is null or items is not null")
    spans = met.select("doc_id", "text_id", "n_words", F.when(F.col("at").isNotNull(), _shared_span()).alias("span"), "items")
    return spans.groupBy("doc_id", "text_id", "n_words").agg(
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.flatten(F.collect_set(F.when(F.col("span").isNotNull(), F.col("items")))).alias("items")).select(
        "doc_id", "n_words", "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def covered_words(spans: str = "spans") -> Column:
    """Words inside at least one of the ordered ``spans``."""
    return F.expr(f"""aggregate({spans}, named_struct('reached', 0, 'words', 0L), (seen, span) -> named_struct(
        'reached', greatest(seen.reached, span.stop),
        'words', seen.words + greatest(0, span.stop - greatest(seen.reached, span.start))), seen -> seen.words)""")
