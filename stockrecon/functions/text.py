"""Text transforms for the shop: tag and description cleaning, tag lists, number text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_tags(tags_raw: Column) -> Column:
    """Null as empty; every char other than ASCII letter, digit or comma becomes a comma;
    runs of commas collapse to one.  No trimming."""
    s = F.coalesce(tags_raw, F.lit(""))
    return F.regexp_replace(F.regexp_replace(s, "[^0-9A-Za-z,]", ","), ",{2,}", ",")


def clean_description(description: Column) -> Column:
    """Null as empty; delete every char other than ASCII letter, digit or space;
    runs of spaces collapse to one.  No trimming."""
    s = F.coalesce(description, F.lit(""))
    return F.regexp_replace(F.regexp_replace(s, "[^0-9A-Za-z ]", ""), " {2,}", " ")


def split_tags(tags_raw: Column) -> Column:
    """Split on commas, drop empty pieces, keep each piece as ``{name}``.

    Pieces are not trimmed, order and repeats are kept; null stays null.
    """
    pieces = F.filter(F.split(tags_raw, ","), lambda t: t != F.lit(""))
    return F.transform(pieces, lambda t: F.struct(t.alias("name")))


def decimal_text(value: Column) -> Column:
    """A decimal as plain text without trailing fractional zeros or a bare point.

    12.200000 -> '12.2', 100.000000 -> '100', 0.000000 -> '0'.  Null stays null.
    """
    s = value.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")
    plain = F.when(s.contains("."), trimmed).otherwise(s)
    return F.when(plain == "-0", F.lit("0")).otherwise(plain)
