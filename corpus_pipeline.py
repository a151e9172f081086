"""Prepare a corpus for training: filter, remove repeats and leaks, encode.

Each stage takes a session, the documents so far and the folder with the other
tables, and returns a DataFrame. The result of a stage is written and read
again before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm import decontamination, line_dedup, passage_quality, pieces, queries, simhash
from hierloom.llm.tables import stored
from hierloom.sources.tables import scan_parquet, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the least one; rows without an id stay if their text scores well too."""
    model = queries.quality_model(spark, sf_dir, docs)

    @F.pandas_udf("double")
    def score(column):
        return column.fillna("").map(model.score).astype("float64")

    return docs.where(score(F.coalesce(docs["text"], F.lit(""))) >= queries.QUALITY_LEAST_SCORE)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those that had only such lines go."""
    left = line_dedup.dedup_lines(docs.where(F.coalesce("text", F.lit("")) != "")).where("text <> ''")
    empty = docs.where(F.coalesce("text", F.lit("")) == "")
    return left.unionByName(empty).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = scan_parquet(spark, table_path(sf_dir, "benchmark"), ["item_id", "text"])
    return decontamination.without_items(docs, benchmark)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document left, and the text decoded from them."""
    return pieces.encode_and_decode(docs, queries.piece_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
