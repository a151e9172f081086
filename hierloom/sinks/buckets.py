"""Entity tables stored in buckets by dwelling, so that the job's joins need no shuffle.

The shuffle is paid once, when a delivery is stored. Every later run reads the
rows of a dwelling, its households and its persons in the same task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hierloom import census
from hierloom.sources.tables import CensusTables

FILES_PER_BUCKET = 8


def store_in_buckets(tables: CensusTables, name: str, buckets: int) -> None:
    """Save the three entity tables as ``<name>_dwellings`` and so on, in ``buckets`` by ``id_vivienda``.

    Each bucket is written by up to ``FILES_PER_BUCKET`` tasks, so a dwelling
    with very many persons doesn't hold up one of them. Tables of these names
    must not exist.
    """
    for table, columns in census.TABLE_COLUMNS.items():
        rows = getattr(tables, table)
        bucket, part = F.expr(f"pmod(hash(id_vivienda), {buckets})"), F.xxhash64(*columns) % FILES_PER_BUCKET
        (rows.repartition(buckets, bucket, part).write.bucketBy(buckets, "id_vivienda").sortBy("id_vivienda")
         .format("parquet").saveAsTable(f"{name}_{table}"))


def read_buckets(spark: SparkSession, name: str, dictionaries: CensusTables) -> CensusTables:
    """The tables stored as ``name``, with the codebook and territories of ``dictionaries``."""
    return dictionaries.with_entities(**{table: spark.table(f"{name}_{table}") for table in census.TABLE_COLUMNS})
