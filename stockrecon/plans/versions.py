"""Versioned tables in a shared store folder.

Parquet files cannot be updated in place, so each run writes the next version of a
table into its own folder ``<store>/<table>/v=<number>-<run>``.  Numbers increase, and
the highest complete version is the newest.  A run writes a table once: a retry under
the same run id finds what is saved and does not write again.  A half-written version
is left aside and its number is not used again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, order=True)
class Version:
    number: int
    run: str
    complete: bool
    path: str


def versions(spark: SparkSession, store: str, table: str) -> list[Version]:
    """All versions of a table, the oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(os.path.join(store, table))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v="):
            number, run = name[2:].split("-", 1)
            complete = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append(Version(int(number), run, complete, os.path.join(store, table, name)))
    return sorted(found)


def saved(spark: SparkSession, store: str, table: str, run: str) -> str | None:
    """The folder in which this run has already saved the table."""
    return next((v.path for v in versions(spark, store, table) if v.complete and v.run == run), None)


def save(df: DataFrame, store: str, table: str, run: str, kind: str = "parquet") -> str:
    """Writes the run's version of a table, unless the run has one, and returns its folder."""
    spark = df.sparkSession
    if path := saved(spark, store, table, run):
        return path
    number = max((v.number for v in versions(spark, store, table)), default=0) + 1
    path = os.path.join(store, table, f"v={number:08d}-{run}")
    df.write.format(kind).save(path)
    return path


def read_latest(spark: SparkSession, store: str, table: str, run: str | None = None) -> DataFrame | None:
    """The newest version, or None.  With ``run``, the one that this run started from."""
    found = [v for v in versions(spark, store, table) if v.complete]
    own = min((v.number for v in found if v.run == run), default=None)
    found = [v for v in found if own is None or v.number < own]
    return spark.read.parquet(found[-1].path) if found else None
