"""Session settings and the shared scratch location.

Jobs that cut lineage, keep streaming state or write versions need a folder every
executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local session (tests, a laptop) gets a fresh folder
below its warehouse when the setting is absent.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming replay removal keeps every movement id seen; RocksDB holds that state
    # on local disk with checkpointed snapshots instead of on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stockrecon", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``.  When unset, a local session gets a new
    folder below its warehouse (and the setting is filled in); a cluster session fails,
    because a machine-local folder would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"_work-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "work", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint root and read again.

    Cuts lineage like ``checkpoint()`` but stores compressed columns, and later reads
    take only the columns that they need.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
