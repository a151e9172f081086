"""Named queries over the text tables: functions of a session and the folder with the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm import (
    alignment, ball_tree, decontamination, line_dedup, passage_quality, pieces, shards, simhash, subword_toxicity, warc)
from hierloom.sources.tables import scan_parquet, table_path

# Part of the labelled documents that is kept from training: a remainder of crc32 of the id.
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
QUALITY_LEAST_SCORE = 0.7
SHARDS = 40


def _table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return scan_parquet(spark, table_path(base_dir, name), list(columns))


def _held_out(folds: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == remainder


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    held_out = _held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    labels = _table(spark, base_dir, "labels", "doc_id", "toxic").where(~held_out)
    found = subword_toxicity.score(docs, subword_toxicity.fit(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> passage_quality.PassageModel:
    """Quality model learnt from the labelled rows of ``docs`` outside the held-out quarter."""
    labels = _table(spark, base_dir, "labels", "doc_id", "quality").where(~_held_out(QUALITY_FOLDS, QUALITY_HELD_OUT))
    return passage_quality.fit(docs, labels)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out quarter."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    found = passage_quality.score(docs, quality_model(spark, base_dir, docs))
    return found.select("doc_id", _held_out(QUALITY_FOLDS, QUALITY_HELD_OUT).alias("held_out"), "score",
                        (F.col("score") >= QUALITY_LEAST_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    found = shards.assign_shards(_table(spark, base_dir, "documents", "doc_id", "text"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item's shingles found."""
    return decontamination.find_items(_table(spark, base_dir, "documents", "doc_id", "text"),
                                      _table(spark, base_dir, "benchmark", "item_id", "text"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the lines that are left once repeated ones are removed from the corpus."""
    return line_dedup.dedup_lines(_table(spark, base_dir, "documents", "doc_id", "text"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    return warc.archive_and_read(_table(spark, base_dir, "pages", "page_id", "url", "html")).drop("payload")


def piece_vocabulary(folder: str | None = None) -> pieces.Pieces:
    """The vocabulary ``piece_bpe_32k.model`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.load_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids, and the text decoded from them."""
    return pieces.encode_and_decode(_table(spark, base_dir, "documents", "doc_id", "text"), piece_vocabulary())


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors with the largest inner products with every hundredth one."""
    vectors = _table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return ball_tree.largest_inner_products(vectors, vectors.where("vec_id % 100 = 0"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a byte-level vocabulary and a SentencePiece one match in every document.

    Reads ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(
        _table(spark, base_dir, "documents", "doc_id", "text"), alignment.BytePairs(os.path.join(folder, "byte_bpe_50k.json")),
        alignment.SentencePieces(os.path.join(folder, "piece_bpe_32k.model")))
