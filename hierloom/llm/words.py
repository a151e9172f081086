"""Word shingles as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Lower-case words between white space; none for an empty text."""
    return F.array_remove(F.split(F.lower(text), r"\s+"), "")


def with_shingle_hashes(rows: DataFrame, words_col: str, *keep: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per shingle of ``size`` words: ``keep``, ``position`` (from 0) and ``shingle`` (long).

    A text of fewer words is one shingle; one without words has none. Each
    word is hashed once, and a shingle is the hash of its words' hashes.
    """
    hashed = rows.where(F.size(words_col) > 0).select(
        *keep, F.transform(words_col, lambda w: F.xxhash64(w)).alias("_hashes"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_hashes") - size, F.lit(0)))
    return hashed.select(*keep, "_hashes", F.explode(starts).alias("position")).select(
        *keep, "position", F.xxhash64(*(F.get("_hashes", F.col("position") + k) for k in range(size))).alias("shingle"))


def shingles(words_col: str | Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct shingles of ``size`` words as text, for exact comparison."""
    listed = F.col(words_col) if isinstance(words_col, str) else words_col
    starts = F.sequence(F.lit(1), F.greatest(F.size(listed) - size + 1, F.lit(1)))
    return F.when(F.size(listed) > 0, F.array_distinct(
        F.transform(starts, lambda i: F.array_join(F.slice(listed, i, size), " ")))).otherwise(
        F.array().cast("array<string>"))
