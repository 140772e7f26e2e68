"""Removal of repeated lines by an exact set-similarity join, in DataFrame operations only.

A line is the set of its lower-case words, rarest first. Two lines of enough
similarity share a word among their first few, so only those words are joined
on. Length, position and a 64-bit bitmap of the set rule out most pairs before
the full sets are compared. Of two similar lines the later one is removed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace

#: Word frequencies are counted by hash bucket; so many counts, a byte each, go to every task, whatever the corpus.
FREQUENCY_BUCKETS = 1 << 18


def line_words(line: str) -> Column:
    """The 32-bit hashes of a line's distinct lower-case words, in order of appearance."""
    text = F.lower(F.col(line))
    for blank in "\t\r\v\f":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.array_distinct(F.transform(F.split(text, " "), lambda word: F.hash(word))), F.hash(F.lit("")))


def text_version(text: str) -> Column:
    """A hash that tells texts with the same document id apart, from 0 to 2^31 - 1."""
    return F.hash(text).bitwiseAND(F.lit((1 << 31) - 1))


def _bucket(word: Column) -> Column:
    return word.bitwiseAND(F.lit(FREQUENCY_BUCKETS - 1))


def rarity_classes(lines: DataFrame) -> Column:
    """For each hash bucket, a number from 0 to 127 that rises with the frequency of its words: a byte string."""
    counts = lines.select(F.explode("words").alias("word")).groupBy(_bucket(F.col("word")).alias("bucket")).count()
    classes = bytearray(FREQUENCY_BUCKETS)
    for bucket, count in counts.collect():
        classes[bucket] = min(127, round(3 * math.log2(count)))
    return F.lit(bytes(classes))


def rarest_first(words: str, classes: Column) -> Column:
    """The words in one order for all lines, the rarest first; the upper half of each number holds the rarity."""

    def ranked(word: Column) -> Column:
        rarity = F.ascii(F.substring(classes, _bucket(word) + 1, F.lit(1)).cast("string")).cast("long")
        return F.shiftleft(rarity, 32) + word

    return F.sort_array(F.transform(words, ranked))


def _bitmap(words: str) -> Column:
    """64 bits, of which each word sets one."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word)
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseOR(bit(word)))


def _could_match(percent: int) -> Column:
    """What holds for similar lines ``x`` and ``y`` at the first word they share."""
    return F.expr(f"""x.place < y.place and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)
        and (100 + {percent}) * least(x.size - x.pos, y.size - y.pos) >= {percent} * (x.size + y.size)
        and (100 + {percent}) * bit_count(x.bitmap ^ y.bitmap) <= {100 - percent} * (x.size + y.size)""")


def _rare_words(sets: DataFrame) -> DataFrame:
    """A row for each of the first words of each set, with what is known of its line as ``y``."""
    return sets.select("place", "size", "bitmap", F.posexplode("rarest").alias("pos", "word")).select(
        "word", F.struct("place", "size", "pos", "bitmap").alias("y"))


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.col("x.place").alias("earlier"), F.col("y.place").alias("later")).distinct()


def _similar(pairs: DataFrame, lines: DataFrame, percent: int, workspace: Workspace, name: str) -> DataFrame:
    """The later lines of ``pairs`` (earlier, later) whose full sets are similar enough, as column ``place``."""
    places = pairs.select(F.explode(F.array("earlier", "later")).alias("place")).distinct()
    sets = workspace.store(lines.join(places, "place", "left_semi"), name)
    words = lambda side: sets.select(F.col("place").alias(side), F.col("words").alias(f"words_{side}"))
    shared = F.size(F.array_intersect("words_earlier", "words_later"))
    return (pairs.join(words("earlier"), "earlier").join(words("later"), "later")
            .where(100 * shared >= percent * (F.size("words_earlier") + F.size("words_later") - shared))
            .select(F.col("later").alias("place")).distinct())


def repeated_lines(docs: DataFrame, workspace: Workspace, percent: int = 80, min_words: int = 1) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that are similar to an earlier one, as rows (doc_id, version, line_no).

    Lines are compared as sets of lower-case words; two are similar if they
    have ``percent`` of their union in common. Words are told apart by a 32-bit
    hash, so two different ones count as the same once in 4 billion cases. Earlier
    means a smaller doc_id, then a smaller line number. ``version`` tells texts with the same id apart. Words end at blanks, so a line of a script
    without blanks is one word. Lines of fewer than ``min_words`` different words are never removed;
    by default these are the blank ones.
    """
    # One number orders the lines of a text and keeps them apart from those of another text with its id.
    at = (F.shiftleft(F.col("version").cast("long"), 32) + F.col("line_no")).alias("at")
    lines = workspace.store(
        docs.select("doc_id", text_version("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(F.struct("doc_id", at).alias("place"), line_words("line").alias("words")), "lines")
    lines = lines.where(F.size("words") >= min_words)
    keyed = lines.select("place", F.size("words").alias("size"), _bitmap("words").alias("bitmap"),
                         rarest_first("words", rarity_classes(lines)).alias("words"))
    prefix = F.size("words") - F.ceil(F.size("words") * percent / 100).cast("int") + 1
    # One word more or less makes a very short line too different, so it can only equal others and needs no words to meet by.
    meets = 100 * F.col("size") >= percent * (F.col("size") + 1)
    # Lines of equal sets count as one, the earliest of them.
    keyed = workspace.store(keyed.select(
        "place", "size", "bitmap", F.struct(F.xxhash64("words"), F.xxhash64(F.lit(1), "words")).alias("set_key"),
        F.when(meets, F.slice("words", 1, prefix)).alias("rarest")), "keyed")
    sets = workspace.store(keyed.groupBy("set_key").agg(
        F.min_by(F.struct("place", "size", "bitmap", "rarest"), "place").alias("line")).select("set_key", "line.*"), "sets")
    words = _rare_words(sets)
    earliest = words.groupBy("word").agg(F.min("y").alias("x"), F.count("*").alias("n")).where("n > 1")
    met = workspace.store(words.join(earliest, "word"), "met")

    # First each line against the earliest one that shares a word with it, then those left against all earlier ones.
    first = workspace.store(_pairs(met.where(_could_match(percent))), "first")
    gone = workspace.store(_similar(first, lines, percent, workspace, "first_sets"), "gone")
    workspace.drop("first_sets")
    # Where only two lines share a word, they have been compared.
    crowded = met.where("n > 2").select(F.col("word").alias("same_word"), F.col("y").alias("x"))
    left = _rare_words(sets.join(gone, "place", "left_anti"))
    second = workspace.store(_pairs(left.join(crowded, (F.col("word") == F.col("same_word")) & _could_match(percent)))
                             .join(first, ["earlier", "later"], "left_anti"), "second")
    gone = gone.union(_similar(second, lines, percent, workspace, "second_sets")).withColumn("similar", F.lit(True))
    for done in ("lines", "met", "first"):
        workspace.drop(done)
    firsts = sets.select("set_key", F.col("place").alias("first")).join(
        gone.withColumnRenamed("place", "first"), "first", "left")
    return (keyed.select("set_key", "place").join(firsts, "set_key").where("similar or place > first")
            .select("place.doc_id", F.shiftright("place.at", 32).cast("int").alias("version"),
                    F.col("place.at").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("line_no")).distinct())


def drop_repeated_lines(docs: DataFrame, workspace: Workspace, percent: int = 80, min_words: int = 1) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; all other lines and columns stay as they are.

    Adds n_lines and n_removed. A null text stays null and has no lines.
    Rows with the same id and text count as one document; rows with the same id and different texts
    are compared like any others. Documents that lose all lines stay, with an empty text.
    """
    gone = repeated_lines(docs, workspace, percent, min_words).groupBy("doc_id", "version").agg(
        F.collect_set("line_no").alias("gone")).alias("found")
    same = (F.col("docs.doc_id") == F.col("found.doc_id")) & (text_version("docs.text") == F.col("found.version"))
    text, found = F.col("docs.text"), F.col("found.gone")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line, at: ~F.array_contains(found, at))
    changed = {"text": F.when(found.isNull(), text).otherwise(F.array_join(kept, "\n"))}
    counts = {"n_lines": F.when(text.isNull(), 0).otherwise(F.size(lines)), "n_removed": F.when(found.isNull(), 0).otherwise(F.size(found))}
    columns = [changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns if c not in counts]
    return docs.alias("docs").join(gone, same, "left").select(*columns, *(count.alias(name) for name, count in counts.items()))
