"""Read the raw extracts with their declared schemas.

A data set is a folder holding one parquet dataset per table (``movements.parquet``
and so on).  Reading is lazy: Spark prunes columns and pushes filters such as
``year = 2026`` into the parquet scan, and partition pruning applies when the
ledger was written partitioned by ``year``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockrecon import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data set: ``Tables(spark, d).movements``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
