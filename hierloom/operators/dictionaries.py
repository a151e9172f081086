"""Dictionaries: codebook (field, code) -> label and territories (level, code) -> name.

Both are built as DataFrames that refuse conflicting entries: identical
repeated rows collapse, and a key carrying two different values makes the job
fail instead of picking one. ``Codebook`` then gathers the entries once, after
checking that their number is within a bound, so that decoding can be written
as literal lookups inside one projection.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# A code written as canonical decimal text: the text Spark prints for a BIGINT.
CANONICAL_INT = r"^(0|-?[1-9][0-9]*)$"
_CANONICAL_INT_RE = re.compile(CANONICAL_INT)

# Largest codebook gathered as literal lookups; a larger one is decoded with joins.
MAX_COLLECTED_ENTRIES = 200_000
# Largest per-field literal map; fields with more entries are decoded with a join.
MAX_MAP_ENTRIES = 2_000
# Largest lookup table broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def unique_lookup(df: DataFrame, keys: list[str], value: str, what: str) -> DataFrame:
    """One row per distinct key with its value; fails when a key has two values."""
    agg = df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    message = F.concat(F.lit(f"{what}: key ("), F.concat_ws(", ", *[F.col(k) for k in keys]),
                       F.lit(") has two different values"))
    checked = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.raise_error(message))
    return agg.select(*keys, checked.alias(value))


def literal_rows(rows: list, schema: StructType) -> Column:
    """Gathered rows as one constant array of records.

    The text travels as JSON inside a literal, never as SQL, so no character
    of it means anything to the parser.
    """
    names = schema.fieldNames()
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return F.from_json(F.lit(text), ArrayType(schema), {"mode": "FAILFAST"})


def local_relation(spark, rows: list, schema: StructType) -> DataFrame:
    """A small, already gathered table as an inline relation planned in the JVM.

    Used for checked dictionaries only: broadcasting it then needs no scan and
    no Python worker.
    """
    return spark.range(1).select(F.inline(literal_rows(rows, schema)))


def first_conflict(df: DataFrame, keys: list[str], value: str) -> tuple | None:
    """One key that carries two different values, or None (a small aggregate job)."""
    rows = (df.groupBy(*keys).agg(F.count_distinct(value).alias("n"))
            .where(F.col("n") > 1).select(*keys).limit(1).collect())
    return tuple(rows[0]) if rows else None


def build_codebook(codebook: DataFrame) -> DataFrame:
    """Codebook rows as a lookup from (campo, codigo) to descripcion, text kept exactly."""
    return unique_lookup(codebook.select("campo", "codigo", "descripcion"),
                         ["campo", "codigo"], "descripcion", "codebook")


def build_territory_lookup(territories: DataFrame) -> DataFrame:
    """Territory rows as a lookup from (division, codigo) to territorio."""
    return unique_lookup(territories.select("division", "codigo", "territorio"),
                         ["division", "codigo"], "territorio", "territories")


def code_as_long(code: Column) -> Column:
    """The BIGINT a code stands for when it is canonical decimal text, else NULL.

    Matching a BIGINT column against this is the same as matching its decimal
    text against the code, without turning every row's value into text.
    """
    return F.when(code.rlike(CANONICAL_INT), code.try_cast("long"))


def is_canonical_int(code: str) -> bool:
    return bool(_CANONICAL_INT_RE.match(code)) and -(1 << 63) <= int(code) < 1 << 63


@dataclass
class Codebook:
    """A checked codebook: the lookup DataFrame, plus its entries when small enough.

    ``entries`` maps field -> {code text: label}; it is None when the codebook
    exceeded ``MAX_COLLECTED_ENTRIES`` and every field is decoded with joins.
    """

    frame: DataFrame
    fields: list[str]
    entries: dict[str, dict[str, str]] | None = field(default=None)

    @classmethod
    def from_rows(cls, codebook: DataFrame, max_entries: int = MAX_COLLECTED_ENTRIES,
                  exclude_fields: list[str] | tuple[str, ...] = ()) -> "Codebook":
        conflict = first_conflict(codebook, ["campo", "codigo"], "descripcion")
        if conflict:
            raise ValueError(f"codebook: key {conflict} has two different values")
        lookup = build_codebook(codebook)
        if exclude_fields:
            lookup = lookup.where(~F.col("campo").isin(list(exclude_fields)))
        # limit(max + 1) bounds what reaches the driver even for a huge table.
        rows = lookup.limit(max_entries + 1).collect()
        if len(rows) <= max_entries:
            entries: dict[str, dict[str, str]] = {}
            for r in rows:
                entries.setdefault(r["campo"], {})[r["codigo"]] = r["descripcion"]
            return cls(lookup, sorted(entries), entries)
        fields = [r["campo"] for r in lookup.select("campo").distinct().collect()]
        return cls(lookup, sorted(fields), None)

    def label(self, campo: str, codigo: str) -> str | None:
        """The label of one entry, looked up in the gathered entries or the frame."""
        if self.entries is not None:
            return self.entries.get(campo, {}).get(codigo)
        rows = (self.frame.where((F.col("campo") == campo) & (F.col("codigo") == codigo))
                .select("descripcion").collect())
        return rows[0][0] if rows else None


def codebook_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entries in which two codebooks differ: ``added``, ``removed`` or ``relabelled``, with both labels.

    Identical repeated entries count once; several labels of a new key are
    entries of their own.
    """
    before = old.select("campo", "codigo", F.struct(F.col("descripcion").alias("label")).alias("old")).distinct()
    after = new.select("campo", "codigo", F.struct(F.col("descripcion").alias("label")).alias("new")).distinct()
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.label").eqNullSafe(F.col("new.label")), "relabelled"))
    return before.join(after, ["campo", "codigo"], "full").select(
        "campo", "codigo", change.alias("change"), F.col("old.label").alias("old_label"),
        F.col("new.label").alias("new_label")).where("change is not null")
