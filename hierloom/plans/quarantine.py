"""Check a delivery against the dictionaries, and set aside the rows that fail before the job runs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom import census
from hierloom.operators.dictionaries import MAX_COLLECTED_ENTRIES, is_canonical_int
from hierloom.sinks.writers import commit_version, new_version
from hierloom.sources.tables import CensusTables

RANGE = re.compile(r"([0-9]+):([0-9]+)")
KEYS = {"dwellings": census.DWELLING_KEY, "households": census.HOUSEHOLD_KEY, "persons": census.PERSON_KEY}


class ValidCodes:
    """The codes that each column may hold, single ones and ranges.

    ``codebook`` holds ``campo`` and ``codigo``, ``territories`` holds
    ``codigo`` and ``division``. A code such as ``0:85`` stands for both ends
    and all whole numbers in between.
    """

    def __init__(self, codebook: DataFrame, territories: DataFrame) -> None:
        self.single: dict[str, set[int]] = {}
        self.ranges: dict[str, list[tuple[int, int]]] = {}
        self.places = {column: self._codes(territories.where(F.col("division") == division).select("codigo"))
                       for column, division in census.TERRITORY_LEVELS.items()}
        for campo, codigo in self._rows(codebook.select("campo", "codigo")):
            single, ranges = self.single.setdefault(campo, set()), self.ranges.setdefault(campo, [])
            bounds = RANGE.fullmatch(codigo)
            if bounds:
                low, high = (min(int(end), (1 << 63) - 1) for end in bounds.groups())
                ranges.append((low, high))
            elif is_canonical_int(codigo):
                single.add(int(codigo))

    @staticmethod
    def _rows(df: DataFrame) -> list:
        rows = df.distinct().limit(MAX_COLLECTED_ENTRIES + 1).collect()
        if len(rows) > MAX_COLLECTED_ENTRIES:
            raise ValueError(f"a dictionary holds more than {MAX_COLLECTED_ENTRIES} codes")
        return rows

    def _codes(self, df: DataFrame) -> set[int]:
        return {int(row[0]) for row in self._rows(df) if is_canonical_int(row[0])}

    def invalid(self, column: str, keys: list[str]) -> Column | None:
        """Whether ``column`` holds an invalid value; None if nothing is known of it. A NULL is invalid in a key only."""
        value, found = F.col(column), []
        if column in keys:
            found.append(value.isNull())
        if column in self.places:
            found.append(~value.isin(self.places[column]))
        if column in self.single:
            known = value.isin(self.single[column])
            for low, high in self.ranges[column]:
                known = known | value.between(low, high)
            found.append(~known)
        return F.coalesce(F.greatest(*found, F.lit(False)), F.lit(False)) if found else None


def with_invalid_columns(df: DataFrame, codes: ValidCodes, keys: list[str]) -> DataFrame:
    """Add ``invalid_columns``: the names of the columns with an invalid value, in text order."""
    checks = {c: codes.invalid(c, keys) for c in sorted(df.columns)}
    named = [F.when(check, F.lit(c)) for c, check in checks.items() if check is not None]
    return df.withColumn("invalid_columns", F.array_compact(F.array(*named)))


def quarantine(tables: CensusTables, codes: ValidCodes, location: str) -> dict[str, DataFrame]:
    """Split each entity table into ``<location>/<table>/valid=true`` and ``valid=false``.

    Returns the rows set aside, with ``invalid_columns``, by table. The numbers
    of valid and invalid values per table and column are stored with the
    commit (``hierloom.sinks.writers.read_counts``); a run without a commit
    is unfinished.
    """
    aside, counts = {}, {}
    for name, keys in KEYS.items():
        rows = getattr(tables, name)
        checked = with_invalid_columns(rows, codes, keys)
        # Two passes, since a write that splits rows by a column first sorts all that a task reads.
        for valid in (True, False):
            checked.where((F.size("invalid_columns") == 0) == F.lit(valid)).write.parquet(f"{location}/{name}/valid={str(valid).lower()}")
        written = rows.sparkSession.read.schema(checked.withColumn("valid", F.lit(True)).schema).parquet(f"{location}/{name}")
        aside[name] = written.where("not valid").drop("valid")
        invalid = dict(aside[name].select(F.explode("invalid_columns").alias("column")).groupBy("column").count().collect())
        total = written.count()
        for column in rows.columns:
            counts[f"{name}.{column}.invalid"] = invalid.get(column, 0)
            counts[f"{name}.{column}.valid"] = total - invalid.get(column, 0)
    commit_version(tables.persons.sparkSession, location, new_version(), counts)
    return aside
