"""Parquet inputs of the job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hierloom import census
from hierloom.sources.delimited import scan_csv


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet input, keeping only ``columns`` in the given order.

    Selecting right after the scan lets the reader skip every other column
    (the plan's ReadSchema lists only these).
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class CensusTables:
    """The inputs of the census job: dwellings, households, persons, codebook and territories.

    Each is given as a DataFrame or as a function that opens it. Such a table
    is opened when it is first used, so a job needs only the tables it reads.
    """

    def __init__(self, **frames: DataFrame | Callable[[], DataFrame]) -> None:
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._frames:
            raise AttributeError(name)
        frame = self._frames[name]
        if not isinstance(frame, DataFrame):
            frame = self._frames[name] = frame()
        return frame

    def with_entities(self, **frames: DataFrame | Callable[[], DataFrame]) -> "CensusTables":
        return CensusTables(**{**self._frames, **frames})


def read_census_tables(spark: SparkSession, base_dir: str) -> CensusTables:
    """Read dwellings, households, persons, codebook and territories under ``base_dir``."""
    columns = {**census.TABLE_COLUMNS, "codebook": ["campo", "codigo", "descripcion"],
               "territories": ["codigo", "division", "territorio"]}
    return CensusTables(**{name: partial(scan_parquet, spark, table_path(base_dir, name), listed)
                           for name, listed in columns.items()})


def with_csv_dictionaries(tables: CensusTables, codebook_path: str, territories_path: str) -> CensusTables:
    """``tables`` with both dictionaries read from text files: the codebook separated by ';', territories by ','."""
    spark = tables.persons.sparkSession
    return tables.with_entities(
        codebook=scan_csv(spark, codebook_path, ";", ["campo", "codigo", "descripcion"]),
        territories=scan_csv(spark, territories_path, ",", ["codigo", "division", "territorio"]))
