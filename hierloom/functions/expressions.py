"""Column expressions used by the cleaning step and the reports.

All are built from Spark's own functions, so they run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hierloom import census

# Text that spells an integer.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def composite_key(*cols: Column | str, sep: str = "|", null_text: str = "None") -> Column:
    """Key columns as text joined with ``sep``; a NULL renders as ``null_text``.

    Used to key rows in reports; joins always use the typed columns.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text))
             for c in cols]
    return F.concat_ws(sep, *parts)


def sentinel_to_int(c: Column, sentinel_label: str | None,
                    sentinel_value: int = census.SUPPRESSED_AGE) -> Column:
    """Decoded text to BIGINT: the sentinel label becomes ``sentinel_value``.

    NULL stays NULL; text that spells an integer becomes it; any other text
    fails the job rather than turning into a wrong number.
    """
    out = F.when(c.isNull(), F.lit(None).cast("long"))
    if sentinel_label is not None:
        out = out.when(c == F.lit(sentinel_label), F.lit(sentinel_value).cast("long"))
    return (out.when(c.cast("string").rlike(INTEGER_TEXT), c.cast("string").cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit("not an integer: "), c.cast("string"))))
            .cast("long"))


def fill_falsy_int(c: Column, default: int = census.MISSING_COUNT, keep_zero: bool = False) -> Column:
    """BIGINT with ``default`` for NULL, empty or non-numeric text and (unless ``keep_zero``) 0."""
    value = c.try_cast("long") if not isinstance(c, str) else F.col(c).try_cast("long")
    if not keep_zero:
        value = F.nullif(value, F.lit(0).cast("long"))
    return F.coalesce(value, F.lit(default).cast("long"))


def cast_nested_int(c: Column) -> Column:
    """BIGINT with no default: NULL stays NULL, a fraction is truncated toward zero."""
    return c.cast("long")


def age_band(age: Column, width: int = 5, top: int = 100,
             suppressed: int | None = census.SUPPRESSED_AGE) -> Column:
    """Band of an integer age: 'a-b' of ``width`` years, 'top+' from ``top`` on,
    'suppressed' for the suppression value and NULL for NULL."""
    low = (F.floor(age / width) * width).cast("long")
    band = F.concat(low.cast("string"), F.lit("-"), (low + width - 1).cast("string"))
    out = F.when(age.isNull(), F.lit(None).cast("string"))
    if suppressed is not None:
        out = out.when(age == suppressed, F.lit("suppressed"))
    return out.when(age >= top, F.lit(f"{top}+")).otherwise(band)
