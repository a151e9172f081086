"""Parent/child operators of a table hierarchy (dwelling 1:N household 1:N person).

The child side is the one preserved: a child without a parent keeps its row
with a NULL parent struct, and a parent without children is set aside as a
reject. Keys are typed columns, never text, so NULLs cannot collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hierloom.operators.skew import DEFAULT_HOT_SHARE, heavy_keys, left_join_split_hot
from hierloom.sinks.writers import stored


def keys_valid(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def valid_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL (the joinable ones)."""
    return df.where(keys_valid(keys))


def malformed_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with at least one NULL key column (they cannot be joined)."""
    return df.where(~keys_valid(keys))


def split_ok_reject(df: DataFrame, keys: list[str], route: str = "route") -> DataFrame:
    """Tag every row with exactly one route: 'ok' when all keys are non-NULL, else 'reject'."""
    return df.withColumn(route, F.when(keys_valid(keys), F.lit("ok")).otherwise(F.lit("reject")))


def first_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the least row comparing ``order`` columns in turn, NULL lowest.

    ``order`` defaults to the non-key columns in table order. The choice is a
    total order, so reruns pick the same winner. Built as a grouped minimum of a
    struct, which aggregates partially before the shuffle: a key stored
    millions of times still sends one row per map task.
    """
    order = order or [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.min(F.struct(*order, *rest)).alias("__winner")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*keys, *[F.col(f"__winner.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def nest_parent(children: DataFrame, parents: DataFrame, keys: list[str], field: str,
                hot_share: float | None = DEFAULT_HOT_SHARE,
                detect_on: DataFrame | None = None,
                keys_in_record: bool = True,
                placed_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every child row with its parent row nested as struct ``field`` (NULL if none).

    ``parents`` must be unique on ``keys`` (use ``first_per_key``), so no child
    is multiplied. The struct is built before the join, so a missing parent is
    a NULL struct rather than a struct of NULLs. With ``keys_in_record`` False
    the key columns are left out of the nested record. ``placed_by`` names
    the keys by which the join places rows, all of ``keys`` by default.
    """
    fields = [c for c in parents.columns if keys_in_record or c not in keys]
    packed = parents.select(*[F.col(k).alias(k) for k in keys],
                            F.struct(*[F.col(c) for c in fields]).alias(field))
    joined = left_join_split_hot(children, packed, keys, hot_share, detect_on=detect_on, placed_by=placed_by)
    return joined.select(*children.columns, field)


def childless_parents(parents: DataFrame, children: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct parent keys that no child row refers to, with ``n_rows`` parent rows each."""
    per_key = parents.where(keys_valid(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_key.join(children.select(*keys).distinct(), keys, "left_anti")  # one row per key, however many children


def cogroup_counts(left: DataFrame, right: DataFrame, keys: list[str],
                   left_name: str, right_name: str) -> DataFrame:
    """One row per key found on either side (NULL keys grouped together) with row counts."""
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias(right_name))
    cond = None
    for k in keys:
        c = lc[k].eqNullSafe(rc[k])
        cond = c if cond is None else cond & c
    joined = lc.join(rc, cond, "full")
    return joined.select(*[F.coalesce(lc[k], rc[k]).alias(k) for k in keys],
                         F.coalesce(F.col(left_name), F.lit(0)).alias(left_name),
                         F.coalesce(F.col(right_name), F.lit(0)).alias(right_name))


def _without_heavy_keys(df: DataFrame, keys: list[str], hot_share: float | None) -> tuple[DataFrame, DataFrame | None]:
    """``df`` without the keys that hold ``hot_share`` of its rows, and the rows of those keys, if there are any."""
    if hot_share is None:
        return df, None
    heavy = heavy_keys(df, keys, hot_share).select(*(F.col(k).alias(f"__{k}") for k in keys))
    found = heavy.collect()
    if not found:
        return df, None
    heavy = F.broadcast(df.sparkSession.createDataFrame(found, heavy.schema))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
    return df.join(heavy, same, "left_anti"), df.join(heavy, same, "left_semi")


def _in_ranges(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` sorted into ranges by all its columns, keys first, with the number of each row's range as ``__range``."""
    rest = [c for c in df.columns if c not in keys]
    # Equal rows may stand in any order, so numbering them lets a range end between them.
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(ranges, *keys, *rest, "__row")
    return ranged.withColumn("__range", F.spark_partition_id()).drop("__row")


def _sorted_members(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with its whole rows as the sorted list ``__rows``."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias("__rows"))


def _as_lists(grouped: DataFrame, keys: list[str], members: list[str], prefix: str) -> DataFrame:
    return grouped.select(*keys, F.size("__rows").cast("long").alias("n_rows"),
                          *[F.col(f"__rows.{c}").alias(prefix + c) for c in members])


def group_rows(df: DataFrame, keys: list[str], prefix: str = "", hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """One row per key (NULL a value of its own) with the members' columns as lists.

    Members are sorted ascending by all columns in table order, NULL first;
    each non-key column C becomes list ``prefix + C`` in that order, so the
    k-th elements of the lists form the k-th member. The lists of a key with
    at least ``hot_share`` of the rows are put together from sorted ranges, so
    that no task holds all its rows one by one, only their values. Where no
    list can be long, None saves the pass that looks for such keys.
    """
    members = [c for c in df.columns if c not in keys]
    light, heavy = _without_heavy_keys(df, keys, hot_share)
    grouped = _as_lists(_sorted_members(light, keys), keys, members, prefix)
    if heavy is None:
        return grouped
    ranged = [*keys, "__range"]
    parts = _as_lists(_sorted_members(_in_ranges(heavy, keys), ranged), ranged, members, prefix)
    lists = [F.flatten(F.sort_array(F.collect_list(F.struct("__range", c)))[c]).alias(c) for c in (prefix + m for m in members)]
    return grouped.unionByName(parts.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), *lists))


def group_rows_in_chunks(df: DataFrame, keys: list[str], size: int, prefix: str = "") -> DataFrame:
    """``group_rows`` with at most ``size`` members a row, numbered by ``chunk`` from 0.

    The chunks of a key, one after the other, hold its members in the order of
    ``group_rows``. Most keys are gathered at once and then cut. Only keys with
    a large share of the rows are sorted across several tasks.
    """
    members = [c for c in df.columns if c not in keys]
    light, heavy = _without_heavy_keys(df, keys, DEFAULT_HOT_SHARE)
    starts = F.sequence(F.lit(0), F.floor((F.size("__rows") - 1) / size).cast("int"))
    cut = F.transform(starts, lambda k: F.slice("__rows", k * size + 1, size))
    grouped = _sorted_members(light, keys).select(*keys, F.posexplode(cut).alias("chunk", "__rows"))
    chunks = _as_lists(grouped.withColumn("chunk", F.col("chunk").cast("long")), [*keys, "chunk"], members, prefix)
    return chunks if heavy is None else chunks.unionByName(_chunks_of_heavy_keys(heavy, keys, size, prefix))


def _chunks_of_heavy_keys(df: DataFrame, keys: list[str], size: int, prefix: str) -> DataFrame:
    """The chunks of keys with very many rows, which are spread over several tasks.

    Rows are sorted into ranges first; each range then starts counting where
    the ones before it ended.
    """
    rest = [c for c in df.columns if c not in keys]
    ranged = stored(_in_ranges(df, keys), "ranged-rows")
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # Few rows: one for each range that goes on with the key of the range before.
    starts = ranged.groupBy(*keys, "__range").count().withColumn("__start", F.sum("count").over(earlier)).where("__start > 0").select(
        *(F.col(k).alias(f"__{k}") for k in keys), F.col("__range").alias("__at"), "__start")
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys), F.col("__range") == F.col("__at"))
    within = Window.partitionBy(*keys, "__range").orderBy(*rest)
    numbered = ranged.withColumn("__nth", F.row_number().over(within)).join(starts, same, "left")
    chunk = F.floor((F.coalesce("__start", F.lit(0)) + F.col("__nth") - 1) / size).alias("chunk")
    numbered = numbered.select(*keys, chunk, *rest)
    return _as_lists(_sorted_members(numbered, [*keys, "chunk"]), [*keys, "chunk"], rest, prefix)


def ungroup_rows(grouped: DataFrame, keys: list[str], members: list[str],
                 prefix: str = "") -> DataFrame:
    """Expand per-key lists back into one row per member under the group's key."""
    zipped = F.arrays_zip(*[F.col(prefix + c).alias(c) for c in members])
    return (grouped.select(*keys, F.explode(zipped).alias("__m"))
            .select(*keys, *[F.col(f"__m.{c}").alias(c) for c in members]))


def first_child_per_parent(children: DataFrame, parent_keys: list[str], child_key: str,
                           parents: DataFrame, flag: str = "has_parent") -> DataFrame:
    """Keep one child per parent (smallest ``child_key``) and count the others dropped.

    ``flag`` tells whether ``parents`` holds the parent key; ``n_dropped``
    counts the parent's other valid child rows, repeats of the kept key included.
    """
    valid = valid_rows(children, parent_keys + [child_key])
    kept = valid.groupBy(*parent_keys).agg(F.min(child_key).alias(child_key),
                                            F.count(F.lit(1)).alias("__n"))
    has_parent = parents.select(*parent_keys).distinct().withColumn(flag, F.lit(True))
    out = kept.join(has_parent, parent_keys, "left")
    return out.select(*parent_keys, child_key,
                      F.coalesce(F.col(flag), F.lit(False)).alias(flag),
                      (F.col("__n") - 1).alias("n_dropped"))
