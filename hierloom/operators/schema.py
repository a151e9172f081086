"""Declared output schemas: loading them and making a table match one.

A declared schema is a JSON list of fields, each with ``name``, ``type``
(INTEGER, STRING, FLOAT, BOOLEAN or RECORD), ``mode`` (REQUIRED or NULLABLE)
and, for a RECORD, its own ``fields``. ``conform_to_schema`` rebuilds a table
to match it by name at every level, never by position.
"""

from __future__ import annotations

import json
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField,
    StructType)

_SCALARS: dict[str, DataType] = {
    "INTEGER": LongType(), "INT64": LongType(), "STRING": StringType(),
    "FLOAT": DoubleType(), "FLOAT64": DoubleType(), "BOOLEAN": BooleanType(), "BOOL": BooleanType(),
}


# Types that a declared type takes in without losing a value.
_NARROWER = {LongType(): {ByteType(), ShortType(), IntegerType()},
             DoubleType(): {FloatType(), ByteType(), ShortType(), IntegerType()}}


class SchemaMismatch(ValueError):
    """The table has a field the declared schema does not list."""


def load_declared_schema(path: str | None = None) -> list[dict]:
    """Fields of a declared schema file; the census person schema by default."""
    if path is None:
        text = resources.files("hierloom.resources").joinpath(
            "census_person_schema.json").read_text(encoding="utf-8")
    else:
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
    return json.loads(text)


def to_struct_type(fields: list[dict]) -> StructType:
    """Spark type of a declared schema (REQUIRED fields are not nullable)."""
    out = []
    for f in fields:
        if f["type"].upper() in ("RECORD", "STRUCT"):
            dtype: DataType = to_struct_type(f["fields"])
        else:
            dtype = _SCALARS[f["type"].upper()]
        out.append(StructField(f["name"], dtype, f.get("mode", "NULLABLE").upper() != "REQUIRED"))
    return StructType(out)


def _same_shape(have: DataType, want: DataType) -> bool:
    """Equal names, order and types at every level, nullability aside."""
    if isinstance(have, StructType) and isinstance(want, StructType):
        return (have.fieldNames() == want.fieldNames()
                and all(_same_shape(a.dataType, b.dataType) for a, b in zip(have.fields, want.fields)))
    return have == want


def _conform(col: Column | None, have: DataType | None, fields: list[dict], path: str) -> list[Column]:
    names = set(have.fieldNames()) if isinstance(have, StructType) else set()
    declared = {f["name"] for f in fields}
    extra = sorted(names - declared)
    if extra:
        raise SchemaMismatch(f"fields not in the declared schema at {path or 'top level'}: {extra}")
    out = []
    for f in fields:
        name, ftype = f["name"], f["type"].upper()
        full = f"{path}.{name}" if path else name
        present = name in names
        child = (col.getField(name) if col is not None else F.col(name)) if present else None
        if ftype in ("RECORD", "STRUCT"):
            child_type = have[name].dataType if present else None
            if present and not isinstance(child_type, StructType):
                raise SchemaMismatch(f"{full} is declared as a record but is {child_type}")
            if present and _same_shape(child_type, to_struct_type(f["fields"])) and not _has_required(f["fields"]):
                out.append(child.alias(name))
                continue
            parts = _conform(child, child_type, f["fields"], full)
            value = (F.when(child.isNull(), F.lit(None)).otherwise(F.struct(*parts))
                     if present else F.lit(None).cast(to_struct_type(f["fields"])))
        else:
            target = _SCALARS[ftype]
            if present:
                value = child if have[name].dataType == target else child.cast(target)
            else:
                value = F.lit(None).cast(target)
        if f.get("mode", "NULLABLE").upper() == "REQUIRED":
            value = F.when(value.isNull(), F.raise_error(F.lit(f"required field {full} is NULL"))) \
                .otherwise(value)
        out.append(value.alias(name))
    return out


def _has_required(fields: list[dict]) -> bool:
    return any(f.get("mode", "NULLABLE").upper() == "REQUIRED"
               or (f.get("fields") and _has_required(f["fields"])) for f in fields)


def conform_to_schema(df: DataFrame, fields: list[dict]) -> DataFrame:
    """Rebuild ``df`` to match the declared ``fields``: names, order and types.

    A declared nullable field missing from the table (or from a nested record)
    is NULL. A field the schema does not declare fails at once; a NULL in a
    REQUIRED field fails the job when it runs. A NULL record stays NULL.
    """
    cols = _conform(None, df.schema, fields, "")
    return df.select(*cols)


def check_readable(have: StructType, fields: list[dict], path: str = "") -> None:
    """Fail, naming the field, unless rows of type ``have`` fit the declared ``fields`` without losing anything.

    Fields are matched by name at every level. They may stand in any order,
    nullable ones may be missing, and numbers may grow wider.
    """
    declared = {f["name"]: f for f in fields}
    for name in have.fieldNames():
        if name not in declared:
            raise SchemaMismatch(f"field {path}{name} is no longer declared; its values would be lost")
    for name, field in declared.items():
        full, wanted = f"{path}{name}", to_struct_type([field])[0].dataType
        if name not in have.fieldNames():
            if field.get("mode", "NULLABLE").upper() == "REQUIRED":
                raise SchemaMismatch(f"required field {full} is missing")
            continue
        found = have[name].dataType
        if isinstance(found, StructType) and isinstance(wanted, StructType):
            check_readable(found, field["fields"], f"{full}.")
        elif found != wanted and found not in _NARROWER.get(wanted, ()):
            raise SchemaMismatch(f"field {full} can't change from {found.simpleString()} to {wanted.simpleString()} without loss")


def read_snapshots(snapshots: dict[str, DataFrame], fields: list[dict]) -> DataFrame:
    """The rows of all ``snapshots`` under the declared ``fields``, with the name of each row's snapshot first.

    A field that a snapshot lacks is NULL in its rows. Every snapshot is
    checked by ``check_readable`` before any row is read.
    """
    for df in snapshots.values():
        check_readable(df.schema, fields)
    parts = [conform_to_schema(df, fields).select(F.lit(name).alias("snapshot"), "*") for name, df in snapshots.items()]
    return reduce(DataFrame.union, parts)
