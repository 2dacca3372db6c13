"""Lenient reading of numbers that arrive as JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def read_number(text: Column, type_name: str, default=None) -> Column:
    """Text to a number of ``type_name``; empty, missing or non-numeric text gives
    ``default`` (null when no default is given).

    Surrounding quotes left by a string-typed JSON field are removed first.
    """
    cleaned = F.trim(F.regexp_replace(text, '^"|"$', ""))
    parsed = cleaned.try_cast(type_name)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(type_name))
