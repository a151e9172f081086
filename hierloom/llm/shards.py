"""Balanced shards: groups of equal texts go, largest first, to the shard with the least bytes.

Only groups larger than a small share of a shard are placed one by one; all
smaller groups are first gathered into bundles of about that size by the hash
of their text. So the scheduling sees a bounded number of items however large
the corpus is, and shards still differ by little more than one bundle, unless
a single group is larger than a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hierloom.llm.tables import stored

# Bundles per shard; groups placed one by one are at most as many again.
GRAIN = 500
# Rows that are numbered in one piece.
PIECE_ROWS = 100_000


def schedule(sizes: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Longest-processing-time scheduling: (item, shard) for each (item, size)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def numbered(rows: DataFrame, part: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, … within each ``part``, without bringing a part together in one task."""
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(1 + rows.count() // PIECE_ROWS)))
    before = Window.partitionBy(part).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part, "_piece").count().select(
        part, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(part, "_piece").orderBy(*order))
    return rows.withColumn("_row", inside).join(starts, [part, "_piece"]).withColumn(
        name, F.col("_start") + F.col("_row") - 1).drop("_piece", "_row", "_start")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  row_bytes: int = 16) -> DataFrame:
    """Place every document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus ``row_bytes``; a null text
    counts as an empty one. Equal texts share a shard. Slots count from 0 in
    each shard without gaps; rows that are equal in everything get slots in
    any order.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = stored(docs.select(docs[id_col].alias("doc_id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "shard-rows")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group"), F.lit(shards * GRAIN)))
    large = F.col("size") * shards * GRAIN >= total
    items = groups.groupBy(F.when(large, F.col("group")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size"))
    placed = docs.sparkSession.createDataFrame(
        schedule([(r["item"], r["size"]) for r in items.toLocalIterator()], shards), "item string, shard int")
    # At most two items for each bundle, so both tables fit every task.
    alone = F.broadcast(placed.select(F.col("item").alias("group"), F.col("shard").alias("alone")))
    bundled = F.broadcast(placed.select(F.col("item").alias("bundle"), F.col("shard").alias("bundled")))
    found = rows.join(alone, "group", "left").withColumn("bundle", bundle).join(bundled, "bundle", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("alone", "bundled").alias("shard"))
    return numbered(stored(found, "sharded"), "shard", ["doc_id", "text_crc32", "size"], "slot")
