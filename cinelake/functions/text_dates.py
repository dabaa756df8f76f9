"""Scalar helpers for dates, text cuts and rounded shares, all built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Exactly yyyy-MM-dd with a four-digit year from 0001; the calendar check is try_to_date's.
_STRICT_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """Text read strictly as ``yyyy-MM-dd`` naming a real calendar date, else null.

    ``2019-3-7``, ``2021-02-30``, padded text and timestamps all give null, whatever
    the session's ANSI setting.
    """
    return F.when(text.rlike(_STRICT_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_strict_date(text: Column) -> Column:
    return strict_date(text).isNotNull()


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def cut_text(text: Column, max_chars: int) -> Column:
    """The first ``max_chars`` code points of a string (null stays null)."""
    return F.substring(text, 1, max_chars)


def truncate_strings(df: DataFrame, max_chars: int) -> DataFrame:
    """Cut every string column to ``max_chars`` code points in one projection."""
    return df.select([
        cut_text(F.col(f.name), max_chars).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def rounded_share(part: Column, total: Column) -> Column:
    """``part * 100 / total`` rounded half up to 2 decimals, as a double.

    Computed in exact integer arithmetic, floor((20000 * part + total) / (2 * total))
    hundredths, so shares such as 102/320 round to 31.88 for up to 4e14 rows.
    """
    num = F.lit(20000).cast("long") * part.cast("long") + total.cast("long")
    den = F.lit(2).cast("long") * total.cast("long")
    hundredths = F.call_function("div", num, den)
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("double")
