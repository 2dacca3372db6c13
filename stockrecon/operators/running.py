"""Running totals of a key's rows in order, also where one key has very many rows.

Rows are dealt by ranges of key and order, so a key with a third of all rows spreads over
many tasks.  Each range totals its own rows; what came before is added from a small table
with one row for each key and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockrecon.session import written


def _add(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


# how a total over a range is made and joined with what came before it; "all" is the sum
# over all rows of the key
FOLDS = {"sum": (F.sum, _add), "max": (F.max, F.greatest), "all": (F.sum, lambda whole, _: whole)}


def deal_by_range(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_range``, dealt by key and order and written once, so that a lost
    executor cannot move a row to another range."""
    return written(rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def running(dealt: DataFrame, key: str, order: list[str], **totals: tuple[str, Column]) -> DataFrame:
    """``dealt`` with one column for each of ``totals``, given as ``name=(fold, value)``.

    A row's total covers its key's rows up to and including itself, in ``order``, which
    must not tie; with the fold ``all`` it covers all of them.  Keys must not be null.  Null values add nothing; a total over nothing but nulls is null.
    """
    so_far = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = dealt.groupBy(key, "_range").agg(*[FOLDS[fold][0](value).alias(name) for name, (fold, value) in totals.items()])
    other = whole.select(key, "_range", *[FOLDS[fold][0](name).over(Window.partitionBy(key) if fold == "all" else before).alias(f"_other_{name}")
                                          for name, (fold, _) in totals.items()])
    own = dealt.select("*", *[(F.lit(None) if fold == "all" else FOLDS[fold][0](value).over(so_far)).alias(f"_own_{name}")
                              for name, (fold, value) in totals.items()])
    return own.join(other, [key, "_range"]).select(
        *dealt.columns, *[FOLDS[fold][1](F.col(f"_other_{name}"), F.col(f"_own_{name}")).alias(name)
                          for name, (fold, _) in totals.items()])
