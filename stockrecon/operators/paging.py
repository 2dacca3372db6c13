"""Pages of a sorted table, also deep ones, from an index of row counts.

Rows are dealt by ranges of the sort key, one folder each.  A small table counts the rows
before each range, so a page tells which ranges hold it, and no other is read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

COUNTS = "range int, n bigint, before bigint"


@dataclass(frozen=True)
class PageIndex:
    """An index in ``folder`` over rows of type ``schema``, in order of ``keys``, nulls first."""

    folder: str
    keys: tuple[str, ...]
    schema: T.StructType

    def _order(self):
        return [F.col(k).asc_nulls_first() for k in self.keys]

    def _rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(T.StructType([*self.schema.fields, T.StructField("range", T.IntegerType())])).parquet(os.path.join(self.folder, "rows"))

    def write(self, rows: DataFrame) -> PageIndex:
        """Fills the folder, which must be new.  Rows that tie on all keys may change places
        between pages."""
        (rows.repartitionByRange(*self._order()).withColumn("range", F.spark_partition_id())
         .sortWithinPartitions("range", *self._order()).write.partitionBy("range").parquet(os.path.join(self.folder, "rows")))
        before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
        (self._rows(rows.sparkSession).groupBy("range").agg(F.count(F.lit(1)).alias("n"))
         .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
         .write.parquet(os.path.join(self.folder, "counts")))
        return self

    def page(self, spark: SparkSession, page: int, size: int) -> DataFrame:
        """Page ``page`` (from 0) of ``size`` rows in order; a page past the end is empty."""
        start = page * size
        counts = spark.read.schema(COUNTS).parquet(os.path.join(self.folder, "counts"))
        # no range is empty, so there are at most as many as the page has rows
        hits = counts.where((F.col("before") < start + size) & (F.col("before") + F.col("n") > start)).collect()
        rows = self._rows(spark).where(F.col("range").isin([r["range"] for r in hits])).drop("range")
        return rows.orderBy(*self._order()).offset(start - min((r["before"] for r in hits), default=start)).limit(size)
