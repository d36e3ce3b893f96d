"""Session settings and the shared working folder of a conversion.

Intermediate layers and CDM targets are written below the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage (HDFS, S3 and
the like) so that a lost executor never loses a written layer.  The library
never picks a machine-local folder by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a conversion relies on: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and switches joins to broadcast at
# run time, when the real sizes are known.  Before that Spark only knows file sizes, and
# the report ids of a few compressed megabytes fill hundreds in the driver, so only
# small files are broadcast unseen.  Rows that already lie together by report are not
# dealt out again to be joined by report and drug sequence.  A task sorts and joins
# many times the size of its compressed rows, so it gets a small share of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one below the session's warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pharmacdm/{label}-{uuid.uuid4().hex[:12]}"
