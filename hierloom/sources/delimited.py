"""Delimited dictionaries: CSV files and raw text lines of delivered files.

Dictionaries arrive either as CSV files (read with Spark's CSV reader) or as
raw lines, one row per line, still carrying byte-order marks, carriage returns
and stray format characters. The line parsers turn such rows into entries with
Spark's string functions, so parsing runs in the executors like any column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Unicode white space (Java regex property) and format characters such as the
# zero-width space and the byte-order mark.
_WS = r"\p{IsWhite_Space}"
_FORMAT_CHARS = r"\p{Cf}"


def scan_csv(spark: SparkSession, path: str, sep: str, names: list[str],
             header: bool = True) -> DataFrame:
    """Read a delimited file with caller-supplied column names, every column as text.

    The header line is skipped rather than read as an entry. Text comes back
    as it stands: an empty field is empty text, doubled quotes inside a quoted
    field are one, and quoted fields may hold separators and line breaks.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names])
    rows = (spark.read.schema(schema)
            .option("sep", sep).option("header", header).option("multiLine", True).option("escape", '"')
            .option("encoding", "UTF-8").option("mode", "FAILFAST")
            .csv(path))
    return rows.select(*(F.coalesce(n, F.lit("")).alias(n) for n in names))


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+\z", "")


def strip_format_and_ws(c: Column) -> Column:
    """Remove format characters anywhere, then surrounding white space."""
    return strip_ws(F.regexp_replace(c, _FORMAT_CHARS, ""))


def _clean_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Lines of one file after the header: one trailing CR dropped, blank lines skipped."""
    text = F.regexp_replace(F.col("texto"), r"\r\z", "")
    text = F.regexp_replace(text, "^\\ufeff", "")
    return (lines.where((F.col("archivo") == file_name) & (F.col("linea") > 1))
            .select("linea", text.alias("texto"))
            .where(~F.col("texto").rlike(rf"^{_WS}*\z")))


def parse_codebook_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse ``campo;codigo;descripcion`` lines into codebook entries.

    The label is everything after the second separator, so an unquoted ``;``
    inside a label stays in the label. Field and code lose format characters
    (zero-width spaces) and surrounding white space; the label keeps inner
    text exactly and an empty label stays empty.
    """
    parts = F.split(F.col("texto"), ";", 3)
    return (_clean_lines(lines, file_name)
            .select(
                F.col("linea").cast("long").alias("linea"),
                strip_format_and_ws(F.get(parts, 0)).alias("campo"),
                strip_format_and_ws(F.get(parts, 1)).alias("codigo"),
                strip_ws(F.get(parts, 2)).alias("descripcion")))


def parse_territory_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse ``codigo,nombre`` lines with standard CSV quoting.

    A quoted field may hold commas, and a doubled quote inside it is one quote.
    The code loses surrounding white space; the name is kept as parsed.
    """
    fields = F.from_csv(F.col("texto"), "codigo STRING, nombre STRING",
                        {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return (_clean_lines(lines, file_name)
            .select(F.col("linea").cast("long").alias("linea"), fields.alias("f"))
            .select("linea", strip_ws(F.col("f.codigo")).alias("codigo"),
                    F.coalesce("f.nombre", F.lit("")).alias("nombre")))
