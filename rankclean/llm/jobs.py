"""The training-data jobs over a folder of tables: ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankclean.llm import (alignment, collision_search, decontamination, licenses, line_dedup, mixing, near_duplicates,
                           packing, page_text, pivot_search, quality, sharding)
from rankclean.llm.storage import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Shares of the tokens that documents of each kind are to have.
MIXTURE = {"clean": 0.97, "poor": 0.03, "toxic": 0.0}


def labelled_kinds(labels: DataFrame) -> DataFrame:
    """The kind of each labelled document: toxic, poor or clean."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", kind.alias("domain")).where("domain is not null")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, Workspace(spark, "line_dedup"))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that its kinds get their shares of the tokens."""
    return mixing.mix_to_targets(_table(spark, folder, "documents"), labelled_kinds(_table(spark, folder, "labels")),
                                 MIXTURE, Workspace(spark, "mixing"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and where."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by pairs of words; the smallest id of a group is kept."""
    groups = near_duplicates.near_duplicate_groups(
        _table(spark, folder, "documents"), Workspace(spark, "near_duplicates"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    shards = sharding.shard_documents(_table(spark, folder, "documents"), Workspace(spark, "shards"))
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in sequences of at most 1024, one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer(), Workspace(spark, "packing"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents whose labels are kept for testing."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_on_labels(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return collision_search.nearest_vectors(_table(spark, folder, "embeddings"))


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth vector."""
    return pivot_search.largest_products(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat ten words in a row of a benchmark item, and of which items."""
    found = decontamination.shared_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), Workspace(spark, "decontamination"))
    return found.select(
        "doc_id", "n_words", decontamination.covered_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")).withColumn("contaminated", F.expr("n_hit > 0"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the word-piece tokenizer correspond in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokens(_table(spark, folder, "documents"), default_tokenizer(), pieces, Workspace(spark, "alignment"))
