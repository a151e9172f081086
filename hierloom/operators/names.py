"""Find the code of a place from its name as somebody wrote it.

Two texts at most two edits apart share a text that is left of each once up to
two characters are taken out. Those remainders are the index: written names
meet only the places that share one, and the edit distance decides.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_SLIPS = 2
# Every accented Latin letter of up to U+017F with the letter it is based on.
ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x180)
            if len(unicodedata.normalize("NFD", chr(c))) > 1}


def plain(name: Column) -> Column:
    """``name`` in lower case, without accents."""
    lower = {a: b for a, b in ACCENTED.items() if a == a.lower()}
    return F.translate(F.lower(name), "".join(lower), "".join(lower.values()))


def _shorter(text: Column) -> Column:
    """Each text left when one character is taken out."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def remainders(text: Column) -> Column:
    """``text`` and all texts left when one or two characters are taken out."""
    once = F.array_distinct(_shorter(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _shorter))))


def resolve_names(written: DataFrame, places: DataFrame, column: str = "written") -> DataFrame:
    """Each different name in ``column`` with the nearest of ``places`` (``codigo``, ``territorio``).

    Returns ``column``, ``codigo`` and ``slips``: the edits that separate the
    names, case and accents aside. Of equally near places the ``codigo`` that
    comes first as text wins. Names without a place within two edits are left
    out, so join the result from the left. Repeated names cost nothing extra.
    """
    known = places.select("codigo", plain(F.col("territorio")).alias("name")).distinct()
    longest = known.agg(F.max(F.length("name"))).first()[0] or 0
    asked = written.select(column).where(F.length(column) <= longest + MOST_SLIPS).distinct().withColumn("asked", plain(F.col(column)))
    index = known.select("*", F.explode(remainders(F.col("name"))).alias("rest"))
    met = asked.select("*", F.explode(remainders(F.col("asked"))).alias("rest")).join(index, "rest")
    slips = F.levenshtein("asked", "name", MOST_SLIPS).cast("long")
    return met.withColumn("slips", slips).where("slips >= 0").groupBy(column).agg(
        F.min(F.struct("slips", "codigo")).alias("best")).select(column, "best.codigo", "best.slips")
