"""Hot keys: finding them in one pass and joining them without a straggler task.

``heavy_keys`` runs Spark's ``approx_top_k`` frequent-items sketch over the
key columns: every task keeps a bounded sketch of at most ``capacity``
counters, and only the sketches are merged, never the key space. They are
merged in levels, so no task ever receives the sketches of all others. A key's
count is off by at most a small multiple of N / capacity, so with the
default capacity every key with a share of 0.5% or more is estimated well
within 5% of its true count.

``left_join_split_hot`` uses those keys to join a skewed child table to a
parent table that is unique on the key: rows of the hot keys meet a broadcast
copy of their (at most 1 / hot_share) parent rows, all other rows go through
the ordinary shuffled join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.functions.expressions import composite_key

DEFAULT_CAPACITY = 20_000
# Share of the child rows from which a join key may be treated as hot.
DEFAULT_HOT_SHARE = 0.001
# A key is split off only when it holds this many times a partition's fair
# share of the rows (the factor adaptive execution uses for skewed partitions).
SKEW_FACTOR = 5.0
# A key with this share of the rows is split off however few partitions there are.
STRAGGLER_SHARE = 0.02
# Sketches that one task merges; the scan's sketches first go to the square of this many tasks.
SKETCHES_AT_ONCE = 64
_SEP = "|"


def heavy_keys(df: DataFrame, keys: list[str], min_share: float,
               capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Keys holding about ``min_share`` or more of the rows, with ``share_estimate``.

    One pass over the rows: frequent-items sketches of the key (as text) and row
    counts. At most ``ceil(1 / min_share)`` keys can qualify, so the result
    is small by construction. Keys are integral or text without '|'.
    """
    top = max(1, math.ceil(1.0 / min_share))
    tracked = max(capacity, 4 * top)
    text = composite_key(*keys, sep=_SEP)
    sketches = df.select(text.alias("__key"), F.spark_partition_id().alias("lane")).groupBy(
        (F.col("lane") % SKETCHES_AT_ONCE ** 2).alias("lane")).agg(
        F.expr(f"approx_top_k_accumulate(__key, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n"))
    for lanes in (SKETCHES_AT_ONCE, 1):
        sketches = sketches.groupBy((F.col("lane") % lanes).alias("lane")).agg(
            F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    summary = sketches.select(F.expr(f"approx_top_k_estimate(sketch, {top})").alias("top"), "n")
    items = summary.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("item"), F.col("t.count").alias("rows"), "n")
    parts = F.split(F.col("item"), f"\\{_SEP}")
    types = {f.name: f.dataType for f in df.schema.fields}
    return (items.where(F.col("rows") >= F.lit(min_share) * F.col("n"))
            .select(*[F.get(parts, i).try_cast(types[k]).alias(k) for i, k in enumerate(keys)],
                    (F.col("rows") / F.col("n")).alias("share_estimate")))


def key_in(keys: list[str], values: list[tuple]) -> Column:
    """True where the key columns equal one of ``values`` (never NULL)."""
    if not values:
        return F.lit(False)
    target = F.struct(*[F.col(k) for k in keys])
    literals = [F.struct(*[F.lit(v).alias(k) for k, v in zip(keys, row)]) for row in values]
    cond = F.coalesce(target.isin(*literals), F.lit(False))
    # Per-column lists as well: the optimizer carries these across the join
    # keys to the other side's scans, where they skip data.
    for i, k in enumerate(keys):
        cond = F.col(k).isin(sorted({row[i] for row in values})) & cond
    return F.coalesce(cond, F.lit(False))


def left_join(child: DataFrame, parent: DataFrame, keys: list[str], placed_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``child LEFT JOIN parent USING keys`` as a sort-merge join.

    With ``placed_by``, some of the keys, the join meets rows by those alone and
    compares the other keys as ranges. Rows that are stored in buckets or were
    shuffled by those keys then stay in place, which a join on all keys would not allow.
    """
    if not placed_by or set(placed_by) == set(keys):
        return child.join(parent.hint("merge"), keys, "left")
    names = {k: f"__parent_{k}" for k in keys}
    met = F.lit(True)
    for k, other in names.items():
        met = met & (F.col(k) == F.col(other) if k in placed_by else (F.col(k) >= F.col(other)) & (F.col(k) <= F.col(other)))
    return child.join(parent.withColumnsRenamed(names).hint("merge"), met, "left").drop(*names.values())


def left_join_split_hot(child: DataFrame, parent: DataFrame, keys: list[str],
                        hot_share: float | None = DEFAULT_HOT_SHARE,
                        capacity: int = DEFAULT_CAPACITY,
                        detect_on: DataFrame | None = None,
                        placed_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``child LEFT JOIN parent USING keys`` with hot child keys split off.

    A key is hot when it holds at least ``hot_share`` of the child rows and
    at least ``SKEW_FACTOR`` times one shuffle partition's fair share or
    ``STRAGGLER_SHARE`` (below that, it does not make a straggler). ``parent`` must hold at most one row
    per key, so the broadcast part has at most 1 / hot_share rows. The rest is a sort-merge join whatever the input
    sizes, so the plan does not change shape with the data: a parent table is
    never broadcast just because it was small in one run. Hot keys are found on ``detect_on`` (default: the
    child), which lets a caller point detection at a cheap scan of the raw key
    columns instead of a derived table. With ``hot_share`` None this is the
    plain join and skew is left to adaptive execution. ``placed_by`` is that of ``left_join``.
    """
    if hot_share is None:
        return left_join(child, parent, keys, placed_by)
    source = child if detect_on is None else detect_on
    partitions = int(child.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(hot_share, min(SKEW_FACTOR / max(partitions, 1), STRAGGLER_SHARE))
    hot_rows = heavy_keys(source, keys, threshold, capacity).select(*keys).collect()
    if not hot_rows:
        return left_join(child, parent, keys, placed_by)
    hot = key_in(keys, [tuple(r) for r in hot_rows])
    hot_part = child.where(hot).join(F.broadcast(parent.where(hot)), keys, "left")
    cold_part = left_join(child.where(~hot), parent.where(~hot), keys, placed_by)
    return hot_part.unionByName(cold_part)
