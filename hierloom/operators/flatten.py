"""The flat view of a nested person table.

Each field inside a nested record becomes a column named by its path joined
with '_' (``hogar_vivienda_cant_hog``). A ``has_<name>`` flag, placed where
the record was, tells whether the record is non-NULL. Structs named in
``keep`` (the territory struct) stay structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hierloom import census


def _flatten(col: Column, dtype: StructType, prefix: str, keep: set[str]) -> list[Column]:
    out: list[Column] = []
    for f in dtype.fields:
        child = col.getField(f.name)
        name = f"{prefix}_{f.name}"
        if isinstance(f.dataType, StructType) and f.name not in keep:
            out.append(child.isNotNull().alias(f"has_{f.name}"))
            out.extend(_flatten(child, f.dataType, name, keep))
        else:
            out.append(child.alias(name))
    return out


def flatten_records(df: DataFrame, keep: tuple[str, ...] = (census.LOCATION_FIELD,)) -> DataFrame:
    """Flat view: nested records become prefixed columns with has_ flags."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType) and f.name not in keep:
            cols.append(F.col(f.name).isNotNull().alias(f"has_{f.name}"))
            cols.extend(_flatten(F.col(f.name), f.dataType, f.name, set(keep)))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
