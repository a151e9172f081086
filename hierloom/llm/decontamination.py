"""Find benchmark items inside documents, however long the document is.

A document holds an item when it contains at least a share ``containment`` of
the item's distinct five-word shingles. Items are split into classes by size.
Of an item with up to ``n`` shingles, a document that holds it can lack
``n - ceil(containment * n)`` at most, so one more than that of the item's
smallest shingle hashes (its MinHash values) are looked up in every document:
one of them is always there. The pairs found are checked on the shingles
themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.tables import place, stored, texts
from hierloom.llm.words import shingles, with_shingle_hashes, words

# MinHash values of all items together that are sent to every task (16 bytes each); more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def _needed(count, containment: float):
    return F.ceil(count * F.lit(containment) - F.lit(1e-9))


def item_minima(items: DataFrame, containment: float) -> DataFrame:
    """The MinHash values looked up for each item: ``item_id``, ``shingle``."""
    hashes = with_shingle_hashes(items, "item_words", "item_id").groupBy("item_id").agg(
        F.sort_array(F.collect_set("shingle")).alias("hashes"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes").cast("double"))))  # of the item's size class
    count = (largest - _needed(largest, containment) + 1).cast("int")
    return hashes.select("item_id", F.explode(F.slice("hashes", F.lit(1), count)).alias("shingle"))


def find_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items they hold: ``doc_id``, ``item_id``, ``containment``.

    Rows without an id are skipped, as are texts without words; an item of
    fewer than five words is found only in documents with just those words.
    Rows that share an id count as one document (or item), whose shingles are
    taken together.
    """
    items = texts(benchmark, item_id_col, item_text_col).where("doc_id is not null").select(
        F.col("doc_id").alias("item_id"), words(F.col("text")).alias("item_words"))
    corpus = texts(docs, id_col, text_col).where("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))
    minima = stored(item_minima(items, containment), "item-minima")
    if minima.count() <= BROADCAST_ROWS:
        minima = F.broadcast(minima)
    pairs = stored(with_shingle_hashes(corpus, "words", "doc_id").join(minima, "shingle").select(
        "doc_id", "item_id").distinct(), "item-pairs")

    item_shingles = items.select("item_id", F.explode(shingles("item_words")).alias("text")).groupBy("item_id").agg(
        F.collect_set("text").alias("item_shingles"))
    held = corpus.join(pairs, "doc_id").join(item_shingles, "item_id").select(
        "doc_id", "item_id", F.size("item_shingles").alias("total"),
        F.explode(F.array_intersect("item_shingles", shingles("words"))).alias("shingle"))
    return held.groupBy("doc_id", "item_id", "total").agg(F.count_distinct("shingle").alias("found")).where(
        F.col("found") >= _needed(F.col("total"), containment)).select(
        "doc_id", "item_id", (F.col("found") / F.col("total")).alias("containment"))


def without_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the documents that hold a benchmark item; the others stay as they are.

    Every row is judged by its own text, also those without an id and those that share one.
    """
    marked = docs.withColumn("_place", place(docs[id_col], docs[text_col]))
    found = find_items(marked, benchmark, containment, "_place", text_col).select(F.col("doc_id").alias("found")).distinct()
    return marked.join(found, marked["_place"] == found["found"], "left_anti").drop("_place")
