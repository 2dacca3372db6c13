"""Parallel extracts of the ERP and shop database tables over JDBC.

Each table is read by ``numPartitions`` concurrent range queries on a numeric key
(``movement_id`` for the ledger, ids elsewhere), so no single connection streams a
whole table, then cast to its declared schema and written as parquet.  The ledger is
written partitioned by ``year`` so that yearly jobs prune partitions.  Filters and
column selections applied later are pushed into the SQL sent to the database.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from stockrecon import schemas


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives in the database and how to split its read."""
    source: str
    key: str
    partitions: int = 8
    partition_by: tuple[str, ...] = ()


# Default layout: our table names as database tables, split on their numeric key.
DEFAULT_SPECS = {
    "movements": TableSpec("movements", "movement_id", 64, ("year",)),
    "causes": TableSpec("causes", "cause", 1),
    "articles": TableSpec("articles", "article_id", 16),
    "barcodes": TableSpec("barcodes", "article_id", 8),
    "mirror": TableSpec("mirror", "shop_id", 8),
    "posts": TableSpec("posts", "shop_id", 8),
    "postmeta": TableSpec("postmeta", "meta_id", 32),
}


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in order, cast to their declared types (names are matched
    case-insensitively, as databases often upper-case them)."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def key_bounds(spark: SparkSession, url: str, spec: TableSpec, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest key, read with one aggregate query in the database."""
    q = f"(SELECT MIN({spec.key}) AS lo, MAX({spec.key}) AS hi FROM {spec.source}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_table(spark: SparkSession, url: str, name: str, spec: TableSpec, properties: dict) -> DataFrame:
    """One table, read in parallel key ranges when the key is numeric."""
    numeric = isinstance(schemas.TABLES[name][spec.key].dataType, (LongType, IntegerType))
    bounds = key_bounds(spark, url, spec, properties) if numeric and spec.partitions > 1 else None
    if bounds is None:
        raw = spark.read.jdbc(url, spec.source, properties=properties)
    else:
        lo, hi = bounds
        raw = spark.read.jdbc(url, spec.source, column=spec.key, lowerBound=lo, upperBound=hi + 1,
                              numPartitions=spec.partitions, properties=properties)
    return conform_to(raw, schemas.TABLES[name])


def extract_tables(spark: SparkSession, url: str, out_dir: str, properties: dict | None = None,
                   specs: dict[str, TableSpec] | None = None) -> dict[str, str]:
    """Copies each table to ``<out_dir>/<name>.parquet`` with declared types."""
    properties = dict(properties or {})
    written = {}
    for name, spec in (specs or DEFAULT_SPECS).items():
        path = os.path.join(out_dir, f"{name}.parquet")
        writer = read_table(spark, url, name, spec, properties).write.mode("overwrite")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(path)
        written[name] = path
    return written
