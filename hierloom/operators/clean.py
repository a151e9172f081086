"""Cleaning the nested person record.

One projection: integer age, raw territory codes and repeated ids removed at
every level, a defaulted household count and an integer person count. A NULL
household or dwelling stays NULL and never becomes a struct of defaults.

Nested records are rebuilt field by field from the input column rather than
through chains of ``withField``/``dropFields``, which keeps the generated code
small: every field access reads the input attribute directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hierloom import census
from hierloom.functions.expressions import cast_nested_int, fill_falsy_int, sentinel_to_int


def _rebuild(col: Column, dtype: StructType, drop: dict[str, list[str]],
             fix: dict[str, Callable[[Column], Column]], path: str) -> Column:
    """Struct ``col`` without the fields listed for ``path`` in ``drop``, with
    ``fix`` applied to the listed leaf paths; NULL stays NULL."""
    parts = []
    for f in dtype.fields:
        full = f"{path}.{f.name}"
        if f.name in drop.get(path, []):
            continue
        child = col.getField(f.name)
        if isinstance(f.dataType, StructType) and (full in drop or any(k.startswith(full + ".") for k in fix)):
            child = _rebuild(child, f.dataType, drop, fix, full)
        elif full in fix:
            child = fix[full](child)
        parts.append(child.alias(f.name))
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*parts))


def _reshape(df: DataFrame, top_drop: list[str], drop: dict[str, list[str]],
             fix: dict[str, Callable[[Column], Column]], household_field: str) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name in top_drop:
            continue
        if f.name == household_field and isinstance(f.dataType, StructType):
            cols.append(_rebuild(F.col(f.name), f.dataType, drop, fix, f.name).alias(f.name))
        elif f.name in fix:
            cols.append(fix[f.name](F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def drop_nested_fields(df: DataFrame,
                       top: list[str] = census.DROP_FROM_PERSON,
                       household: list[str] = census.DROP_FROM_HOUSEHOLD,
                       dwelling: list[str] = census.DROP_FROM_DWELLING,
                       household_field: str = census.HOUSEHOLD_FIELD,
                       dwelling_field: str = census.DWELLING_FIELD) -> DataFrame:
    """Remove fields from the person, its household struct and the nested dwelling.

    A field that is absent is not an error, and a NULL struct stays NULL.
    """
    drop = {household_field: list(household),
            f"{household_field}.{dwelling_field}": list(dwelling)}
    return _reshape(df, list(top), drop, {}, household_field)


def clean_record(df: DataFrame, suppressed_label: str | None,
                 age: str = "edad",
                 household_field: str = census.HOUSEHOLD_FIELD,
                 dwelling_field: str = census.DWELLING_FIELD,
                 keep_zero_households: bool = False) -> DataFrame:
    """Clean the nested person: age as BIGINT (suppression label to -1), fields
    dropped as in ``drop_nested_fields``, dwelling ``cant_hog`` defaulted to -1
    where NULL or 0 and ``cant_per`` cast to BIGINT, each only where its level exists.
    """
    dwelling_path = f"{household_field}.{dwelling_field}"
    drop = {household_field: list(census.DROP_FROM_HOUSEHOLD),
            dwelling_path: list(census.DROP_FROM_DWELLING)}
    fix: dict[str, Callable[[Column], Column]] = {
        age: lambda c: sentinel_to_int(c, suppressed_label),
        f"{dwelling_path}.cant_hog": lambda c: fill_falsy_int(c, keep_zero=keep_zero_households),
        f"{dwelling_path}.cant_per": cast_nested_int,
    }
    return _reshape(df, list(census.DROP_FROM_PERSON), drop, fix, household_field)


def clean_parent_record(df: DataFrame, dwelling_field: str = census.DWELLING_FIELD,
                        keep: list[str] | tuple[str, ...] = tuple(census.HOUSEHOLD_KEY),
                        keep_zero_households: bool = False) -> DataFrame:
    """The household-level part of ``clean_record``, applied to nested households
    before they are joined to persons.

    Drops the household's raw territory codes and rebuilds its dwelling
    without territory codes and id, with the two counts fixed. The key
    columns in ``keep`` stay for the join; ``nest_parent`` leaves them out of
    the nested record. Cleaning before the join shrinks the shuffled rows and
    keeps each stage's generated code small.
    """
    drop = {dwelling_field: list(census.DROP_FROM_DWELLING)}
    fix: dict[str, Callable[[Column], Column]] = {
        f"{dwelling_field}.cant_hog": lambda c: fill_falsy_int(c, keep_zero=keep_zero_households),
        f"{dwelling_field}.cant_per": cast_nested_int,
    }
    top_drop = [c for c in census.DROP_FROM_HOUSEHOLD if c not in keep]
    return _reshape(df, top_drop, drop, fix, dwelling_field)


def clean_person_level(df: DataFrame, suppressed_label: str | None, age: str = "edad") -> DataFrame:
    """The person-level part of ``clean_record``: integer age and no territory codes."""
    return _reshape(df, list(census.DROP_FROM_PERSON), {},
                    {age: lambda c: sentinel_to_int(c, suppressed_label)}, "")
