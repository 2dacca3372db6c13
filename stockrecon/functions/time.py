"""Calendar parts of instants, always in UTC whatever the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(utc_wall_clock(ts)), "month")
