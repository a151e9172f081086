"""Decoding coded values and resolving territory codes.

Decoding follows three rules. A value v of a coded column c becomes the label
of (c, decimal text of v); a value with no entry comes out as its own text; a
NULL takes the label of (c, 'NA') and stays NULL when that entry is missing or
its label is empty. Matching is on exact text, so a range such as '0:100'
never matches a value.

Small fields are decoded with literal maps inside one projection (no join, no
shuffle, whole-stage code generation). Fields too large for a literal map, and
codebooks too large to gather, are decoded with one left join per field.
Territories are resolved with one left join per level against the lookup,
broadcast when its row count is within ``MAX_BROADCAST_ROWS``.

``enrich_nested`` does all of this at every level of a nested record in one
pass. The job nests raw BIGINT codes first and decodes after the joins, so
the shuffles carry narrow integers instead of labels and the decoding runs in
the many post-shuffle tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from hierloom import census
from hierloom.operators.dictionaries import (
    MAX_BROADCAST_ROWS, MAX_MAP_ENTRIES, Codebook, build_territory_lookup, code_as_long,
    is_canonical_int, literal_rows, local_relation)


def _code_text(c: Column) -> Column:
    return c.cast("string")


def _na_label(entries: dict[str, str], null_code: str) -> str | None:
    label = entries.get(null_code)
    return label if label else None


def decode_expr(c: Column, data_type, entries: dict[str, str],
                null_code: str = census.NULL_CODE) -> Column:
    """Decoded value of one column from its field's entries, as a literal lookup."""
    na = F.lit(_na_label(entries, null_code)).cast("string")
    if isinstance(data_type, IntegralType):
        pairs = [(int(k), v) for k, v in entries.items() if is_canonical_int(k)]
    else:
        pairs = [(k, v) for k, v in entries.items()]
    if pairs:
        entry = StructType([StructField("key", data_type), StructField("value", StringType())])
        known = F.try_element_at(F.map_from_entries(literal_rows(sorted(pairs), entry)), c)
        present = F.coalesce(known, _code_text(c))
    else:
        present = _code_text(c)
    return F.when(c.isNull(), na).otherwise(present)


def _decode_by_join(df: DataFrame, column: str, codebook: Codebook,
                    null_code: str) -> tuple[DataFrame, Column]:
    """Attach the label of one column through a left join with its field's entries."""
    lk = codebook.frame.where(F.col("campo") == column)
    code, label = f"__code_{column}", f"__label_{column}"
    lk = lk.select(F.col("codigo").alias(code), F.col("descripcion").alias(label))
    key = F.coalesce(_code_text(F.col(column)), F.lit(null_code))
    joined = df.join(lk, key == F.col(code), "left")
    value = F.when(F.col(column).isNull(), F.nullif(F.col(label), F.lit(""))).otherwise(
        F.coalesce(F.col(label), _code_text(F.col(column))))
    return joined, value


def decode_columns(df: DataFrame, codebook: Codebook, exclude: list[str] | tuple[str, ...] = (),
                   null_code: str = census.NULL_CODE) -> DataFrame:
    """Replace every coded column with its label; other columns keep their values.

    A column is coded when its name is a field of the codebook and it is not in
    ``exclude``. Coded columns become STRING; column order is kept.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    coded = [c for c in df.columns if c in codebook.fields and c not in exclude]
    exprs: dict[str, Column] = {}
    for c in coded:
        entries = codebook.entries.get(c, {}) if codebook.entries is not None else None
        if entries is not None and len(entries) <= MAX_MAP_ENTRIES:
            exprs[c] = decode_expr(F.col(c), types[c], entries, null_code)
        else:
            df, exprs[c] = _decode_by_join(df, c, codebook, null_code)
    original = list(types)
    return df.select(*[exprs[c].cast(StringType()).alias(c) if c in exprs else F.col(c)
                       for c in original])


class TerritoryLookup:
    """Checked territory lookup, gathered once when it is small enough.

    A lookup within ``max_broadcast_rows`` rows is collected once (conflicting
    names fail here) and served from a local relation: every level of every
    entity is then broadcast from the driver without re-running the scan and
    the check. A larger lookup stays a distributed frame joined without a
    broadcast.
    """

    def __init__(self, territories: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self._levels: dict[str, DataFrame] = {}
        checked = build_territory_lookup(territories)
        rows = checked.limit(max_broadcast_rows + 1).collect()
        self.broadcastable = len(rows) <= max_broadcast_rows
        if self.broadcastable:
            self.frame = local_relation(territories.sparkSession, rows, checked.schema)
        else:
            self.frame = checked

    def _maybe_broadcast(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcastable else df

    def level(self, division: str) -> DataFrame:
        """(code, name) rows of one level, code as BIGINT where it is canonical text."""
        if division not in self._levels:
            self._levels[division] = (
                self.frame.where(F.col("division") == division)
                .select(code_as_long(F.col("codigo")).alias("code"),
                        F.col("codigo").alias("code_text"), F.col("territorio").alias("name")))
        return self._levels[division]

    def by_code(self, level_order: list[str]) -> DataFrame:
        """(code, name) keyed by code alone: where a code exists at several levels,
        the first level of ``level_order`` wins."""
        rank = F.lit(len(level_order))
        for i, division in reversed(list(enumerate(level_order))):
            rank = F.when(F.col("division") == division, F.lit(i)).otherwise(rank)
        ranked = self.frame.select(F.col("codigo"), F.col("territorio"), rank.alias("rank"))
        best = ranked.groupBy("codigo").agg(
            F.min_by("territorio", F.struct("rank", "territorio")).alias("name"))
        return best.select(code_as_long(F.col("codigo")).alias("code"),
                           F.col("codigo").alias("code_text"), "name")

    def attach(self, df: DataFrame, code: Column, code_type, lookup: DataFrame, alias: str,
               unknown: str = census.UNKNOWN_TERRITORY) -> DataFrame:
        """Left join one code to a (code, name) lookup as column ``alias``; a miss gives ``unknown``."""
        key = "code" if isinstance(code_type, IntegralType) else "code_text"
        tmp_code, tmp_name = f"{alias}__code", f"{alias}__name"
        lk = lookup.where(F.col(key).isNotNull()).select(
            F.col(key).alias(tmp_code), F.col("name").alias(tmp_name))
        joined = df.join(self._maybe_broadcast(lk), code == F.col(tmp_code), "left")
        return (joined.withColumn(alias, F.coalesce(F.col(tmp_name), F.lit(unknown)))
                .drop(tmp_code, tmp_name))


def _field_type(schema: StructType, path: str):
    dtype = schema
    for part in path.split("."):
        dtype = dtype[part].dataType
    return dtype


def _path_col(path: str) -> Column:
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c


def enrich_nested(df: DataFrame, codebook: Codebook, territories: TerritoryLookup,
                  nested: list[str] | tuple[str, ...] = (),
                  exclude: list[str] | tuple[str, ...] = tuple(census.NEVER_DECODED),
                  levels: dict[str, str] | None = None,
                  out: str = census.LOCATION_FIELD,
                  unknown: str = census.UNKNOWN_TERRITORY,
                  null_code: str = census.NULL_CODE) -> DataFrame:
    """Enrich a record and the nested records listed in ``nested`` (paths such as
    'hogar' and 'hogar.vivienda'), each level from its own raw codes.

    At every level: struct ``out`` of territory names is added after the
    level's own fields and before its nested records, and every coded field
    is decoded. Nested records not listed pass through unchanged. Raw
    territory codes stay. A NULL nested record stays NULL.
    """
    levels = levels or census.TERRITORY_LEVELS
    schema = df.schema
    paths = [""] + list(nested)
    lookups = {column: territories.level(division) for column, division in levels.items()}
    names: dict[str, dict[str, str]] = {}
    for i, path in enumerate(paths):
        level_type = schema if path == "" else _field_type(schema, path)
        names[path] = {}
        for column in levels:
            if column not in level_type.fieldNames():
                continue
            alias = f"__loc{i}_{column}"
            full = column if path == "" else f"{path}.{column}"
            df = territories.attach(df, _path_col(full), _field_type(schema, full),
                                    lookups[column], alias, unknown)
            names[path][column] = alias

    def build(path: str, level_type: StructType) -> list[Column]:
        cols = []
        child_structs = []
        for f in level_type.fields:
            full = f.name if path == "" else f"{path}.{f.name}"
            if full in paths or isinstance(f.dataType, StructType):
                child_structs.append((f.name, full, f.dataType))
                continue
            c = _path_col(full)
            entries = codebook.entries.get(f.name) if codebook.entries is not None else None
            if f.name in codebook.fields and f.name not in exclude and entries is not None:
                c = decode_expr(c, f.dataType, entries, null_code).cast(StringType())
            elif f.name in codebook.fields and f.name not in exclude:
                raise ValueError(f"field {f.name} needs a join to decode; use decode_columns")
            cols.append(c.alias(f.name))
        if names[path]:
            cols.append(F.struct(*[F.col(a).alias(c) for c, a in names[path].items()]).alias(out))
        for name, full, dtype in child_structs:
            if full not in paths:
                cols.append(_path_col(full).alias(name))
                continue
            inner = F.struct(*build(full, dtype))
            cols.append(F.when(_path_col(full).isNull(), F.lit(None)).otherwise(inner).alias(name))
        return cols

    return df.select(*build("", schema))


def resolve_territory(df: DataFrame, territories: TerritoryLookup,
                      levels: dict[str, str] | None = None,
                      out: str = census.LOCATION_FIELD,
                      unknown: str = census.UNKNOWN_TERRITORY) -> DataFrame:
    """Add struct ``out`` with the name of each territory code at its own level.

    Each code is looked up only at its level ('Región', 'Provincia', 'Comuna'),
    so a code that exists at two levels never takes the other level's name. A
    NULL or unknown code gives ``unknown`` at that level only; levels are not
    checked against each other.
    """
    levels = levels or census.TERRITORY_LEVELS
    cols = df.columns
    names = []
    for column, division in levels.items():
        alias = f"__name_{column}"
        df = territories.attach(df, F.col(column), df.schema[column].dataType,
                                territories.level(division), alias, unknown)
        names.append(F.col(alias).alias(column))
    return df.select(*cols, F.struct(*names).alias(out))


def resolve_by_code(df: DataFrame, territories: TerritoryLookup,
                    columns: list[str] | None = None,
                    level_order: list[str] | None = None,
                    unknown: str = census.UNKNOWN_TERRITORY) -> DataFrame:
    """Add ``<column>_nombre`` for each code, looked up by code alone at any level.

    Where a code exists at several levels the most detailed one wins
    (Comuna, then Provincia, then Región).
    """
    columns = columns or census.TERRITORY_COLUMNS
    level_order = level_order or list(reversed(list(census.TERRITORY_LEVELS.values())))
    lookup = territories.by_code(level_order)
    for column in columns:
        df = territories.attach(df, F.col(column), df.schema[column].dataType,
                                lookup, f"{column}_nombre", unknown)
    return df


def enrich(df: DataFrame, codebook: Codebook, territories: TerritoryLookup,
           exclude: list[str] | tuple[str, ...] = tuple(census.NEVER_DECODED)) -> DataFrame:
    """One entity step of the job: territory struct from the raw codes, then decoding.

    One row out per row in; raw territory codes stay, so later steps can still
    compare them. Only top-level columns are touched: nested records (already
    enriched parents) pass through and ``ubicacion`` goes before them.
    """
    if codebook.entries is not None:
        return enrich_nested(df, codebook, territories, exclude=exclude)
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, StructType)]
    plain = [c for c in df.columns if c not in nested]
    located = resolve_territory(df, territories)
    decoded = decode_columns(located, codebook, exclude=exclude)
    return decoded.select(*plain, census.LOCATION_FIELD, *nested)
