"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.tables import texts


def balanced_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_class: int) -> DataFrame:
    """``label`` (0 or 1) and ``text`` of at most ``per_class`` documents of each class.

    The documents with the smallest hash of their id are taken, so a rerun
    takes the same ones. Only their ids, ``2 * per_class`` rows at most, are
    sent to every task.
    """
    known = labels.select(labels[id_col].alias("sample_id"), labels[label_col].cast("int").alias("label")).where(
        "sample_id is not null")
    chosen = reduce(DataFrame.union, (
        known.where(F.col("label") == label).orderBy(F.xxhash64("sample_id"), "sample_id").limit(per_class)
        for label in (0, 1)))
    found = texts(docs, id_col, text_col)
    return found.join(F.broadcast(chosen), found["doc_id"] == chosen["sample_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").select("label", "text")
