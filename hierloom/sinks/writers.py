"""Writers of the job's outputs.

A table is a folder of immutable snapshots::

    <location>/data/<version>/            Parquet files of one run
    <location>/rejects/<version>/<stage>/ JSON Lines rejects of that run
    <location>/commits/<version>/         commit record, written last

A run writes its files under a new version and then its commit record;
readers take the newest committed version. Replacing a table is therefore
all or nothing: a failed or stopped run leaves no commit and is never read,
and a rerun simply commits a newer version. Earlier snapshots stay on
storage until an operator removes them; the library never deletes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hierloom.operators.schema import to_struct_type
from hierloom.session import fresh_location


COMMIT_SCHEMA = "version string, counts array<struct<counter: string, records: bigint>>"


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, location: str, version: str, counts: dict[str, int] | None = None) -> None:
    record = spark.createDataFrame([(version, list((counts or {}).items()))], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{location}/commits/{version}")


def committed(spark: SparkSession, location: str) -> DataFrame:
    """``version`` and ``counts`` of every commit at ``location``; none if nothing was ever committed."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{location}/commits/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Newest committed version of the table at ``location``, or None if there is none."""
    return committed(spark, location).agg(F.max("version")).first()[0]


def read_table(spark: SparkSession, location: str, schema: StructType | None = None) -> DataFrame:
    """The rows of the newest committed snapshot."""
    version = latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot at {location}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{location}/data/{version}")


def write_table(df: DataFrame, location: str, version: str | None = None,
                commit: bool = True) -> str:
    """Replace the table at ``location`` with ``df`` in one batch write.

    Creates the table if absent. Returns the version written. With
    ``commit=False`` the caller commits later (after writing rejects too).
    """
    version = version or new_version()
    df.write.mode("errorifexists").parquet(f"{location}/data/{version}")
    if commit:
        _commit(df.sparkSession, location, version)
    return version


def commit_version(spark: SparkSession, location: str, version: str, counts: dict[str, int] | None = None) -> None:
    """Make ``version`` the visible snapshot of the table at ``location``, and store the run's ``counts`` with it."""
    _commit(spark, location, version, counts)


def read_counts(spark: SparkSession, location: str, version: str) -> DataFrame:
    """The counts stored with ``version``: ``counter``, ``records``."""
    return spark.read.schema(COMMIT_SCHEMA).json(f"{location}/commits/{version}").select(F.inline("counts"))


def clustered(df: DataFrame, columns: list[str], tiebreak: list[str] | None = None,
              partitions: int | None = None) -> DataFrame:
    """``df`` laid out by ``columns`` (ascending, NULL first) for data skipping.

    Rows are range-partitioned by the columns plus ``tiebreak`` and sorted
    within each partition, so every file is sorted and the files' ranges do
    not overlap. The tiebreak lets a very common value of the clustering
    columns spread over several files instead of landing in one task.
    """
    order: list[Column] = [F.col(c).asc_nulls_first() for c in columns + list(tiebreak or [])]
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, location: str, columns: list[str],
                    tiebreak: list[str] | None = None, partitions: int | None = None,
                    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
    """Replace the table at ``location`` with ``df`` laid out by ``columns``.

    ``finish`` turns each sorted row into the row to write, such as a wider
    one, which would be slower to sort.
    """
    return write_table(finish(clustered(df, columns, tiebreak, partitions)), location)


def curve_place(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """A row's place on a space-filling curve over ``columns``, numbers or text.

    Each value is ranked among 2**``bits`` equally full ranges of its column,
    NULL lowest, and the bits of the ranks are interleaved. Rows near each other
    on the curve are near in every column, so files of such rows can be skipped
    whichever column a filter is on. One pass finds the ranges.
    """
    def as_number(column: str) -> Column:
        if not isinstance(df.schema[column].dataType, StringType):
            return F.col(column).cast("double")
        return F.conv(F.rpad(F.hex(F.encode(column, "UTF-8")), 12, "0"), 16, 10).cast("double")  # the first six bytes

    numbers = [as_number(c) for c in columns]
    cuts = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = df.agg(*(F.percentile_approx(n, cuts).alias(f"cuts{k}") for k, n in enumerate(numbers))).first()
    place = F.lit(0).cast("long")
    for k, number in enumerate(numbers):
        limits = F.array(*map(F.lit, sorted(set(found[k] or [])))).cast("array<double>")
        rank = F.when(number.isNull(), 0).otherwise(F.size(F.filter(limits, lambda x: x <= number)))
        for bit in range(bits):
            value = F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long")
            place = place.bitwiseOR(F.shiftleft(value, bit * len(columns) + k))
    return place


def write_by_curve(df: DataFrame, location: str, columns: list[str], tiebreak: list[str], partitions: int | None = None,
                   finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
    """Replace the table at ``location`` with ``df`` laid out so that a filter on any one of ``columns`` skips files.

    ``tiebreak`` lets rows that are equal in ``columns`` spread over several
    files. ``finish`` is that of ``write_clustered``.
    """
    placed = df.withColumn("__place", curve_place(df, columns))
    return write_clustered(placed, location, ["__place"], tiebreak, partitions, lambda rows: finish(rows.drop("__place")))


def write_jsonl(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``df`` to a new folder as UTF-8 JSON Lines, NULL fields kept as null.

    With ``compression`` "gzip" the files take a small part of the room, since
    each line repeats all field names. Readers need no option for it.
    """
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("encoding", "UTF-8").option("compression", compression).json(path))
    return path


def read_jsonl(spark: SparkSession, path: str, fields: list[dict] | StructType) -> DataFrame:
    """Read JSON Lines written by ``write_jsonl`` with a declared schema."""
    schema = fields if isinstance(fields, StructType) else to_struct_type(fields)
    return spark.read.schema(nullable_schema(schema)).option("mode", "FAILFAST").json(path)


def nullable_schema(schema: StructType) -> StructType:
    """``schema`` with every field nullable, as files are read back."""
    return StructType.fromJson(_nullable(schema.jsonValue()))


def _nullable(value):
    if isinstance(value, dict):
        out = {k: _nullable(v) for k, v in value.items()}
        if "nullable" in out:
            out["nullable"] = True
        return out
    if isinstance(value, list):
        return [_nullable(v) for v in value]
    return value


def write_rejects(rejects: dict[str, DataFrame], location: str, version: str) -> dict[str, str]:
    """Write each stage's rejects as compressed JSON Lines to its own folder of ``version``."""
    paths = {}
    for stage, df in rejects.items():
        path = f"{location}/rejects/{version}/{stage}"
        write_jsonl(df, path, "gzip")
        paths[stage] = path
    return paths


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back, so that later steps don't repeat its work."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
