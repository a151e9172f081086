"""Generic aggregations for reports: counts with shares, top-n, null and value counts.

Shares are computed over the aggregated rows, whose number is bounded by the
cardinality of the grouping fields (coded answers and territory names, bounded
by the dictionaries), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, groups: dict[str, Column | str], count_name: str = "rows") -> DataFrame:
    """Rows per distinct combination of the group expressions (NULL a group of its own)."""
    cols = [(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in groups.items()]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def with_share(df: DataFrame, count_col: str, within: list[str] | None = None,
               share_name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over the rows sharing ``within`` (all rows if empty)."""
    w = Window.partitionBy(*[F.col(c) for c in within]) if within else Window.partitionBy()
    return df.withColumn(share_name, F.col(count_col) / F.sum(count_col).over(w))


def distribution(df: DataFrame, fields: dict[str, str], count_name: str = "persons",
                 share_name: str = "share") -> DataFrame:
    """Counts and shares of rows by any top-level or nested fields (paths such as
    'ubicacion.region'); ``fields`` maps output names to paths."""
    counted = count_by(df, {name: F.col(path) for name, path in fields.items()}, count_name)
    return with_share(counted, count_name, None, share_name)


def top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n.

    The limit is planned as a per-task top-n followed by a merge of at most
    n rows per task, so no task ever holds more than n rows of the result.
    """
    picked = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return picked.withColumn(rank_name, F.row_number().over(w).cast("long"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, null_share) for every column, one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot("__rows", df.columns, "column_name", "nulls")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("__rows").cast("long").alias("rows"),
                       F.col("nulls").cast("long").alias("nulls"),
                       F.try_divide("nulls", "__rows").alias("null_share"))


def value_counts(df: DataFrame, columns: list[str], null_text: str | None = None) -> DataFrame:
    """(column, value text, rows) over the listed columns, aggregated per task first.

    Values are rendered as text; NULL becomes ``null_text`` (or is skipped
    when ``null_text`` is None).
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "campo string, codigo string, rows long")
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], columns, "campo", "codigo")
    if null_text is None:
        long = long.where(F.col("codigo").isNotNull())
    else:
        long = long.withColumn("codigo", F.coalesce(F.col("codigo"), F.lit(null_text)))
    return long.groupBy("campo", "codigo").agg(F.count(F.lit(1)).alias("rows"))
