"""Shared steps of the operators: plain columns, stored intermediate tables, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.session import fresh_location


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and text columns alone, as ``doc_id`` and ``text``, with null texts as empty ones."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def place(doc_id: Column, text: Column) -> Column:
    """What tells a row from others: its id, null ones last, and a hash of its text. It is never null."""
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), F.xxhash64(text).alias("copy"))


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    The returned table has no lineage to recompute when executors are lost,
    and steps that use it twice don't repeat the work behind it. Rows of
    megabytes need a limit of ``file_rows``: a task holds thousands of rows of
    a file at once, both when it writes and when it reads them.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (``a``, ``b``: long).

    Returns ``node`` and ``component`` for every node that has a link to
    another one; links with a null end or to the node itself are ignored. Each
    round ties every node to its smallest neighbour, first from the larger and
    then from the smaller side, so that long chains halve and no node's
    neighbours are ever gathered in one place. The rounds end when the links
    no longer change, which leaves one star around each smallest node.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, mark = stored(links.distinct(), "links"), None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == mark:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low"), F.col("low")).distinct())
        mark = seen
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high"))
        least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        wide = ends.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low"))
        roots = wide.groupBy("high").agg(F.min("low").alias("least"))
        links = stored(
            wide.join(roots, "high").where("low <> least").select("low", "least")
            .union(roots).toDF("high", "low").distinct(), "links")
