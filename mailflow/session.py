"""SparkSession settings the jobs rely on.

All calendar logic in the package is written against UTC instants and does not depend
on the session time zone; the session is still pinned to UTC so that shown timestamps
and Parquet writes are unambiguous.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str | None = None, app: str = "mailflow", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        # In local mode every task runs inside the driver JVM.
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` and must be set.
    Only a local session (as in tests) without the setting gets a fresh local folder,
    recorded in the session so that every later call agrees on it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = current.get() if current.isDefined() else None
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="mailflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def reliable_checkpoint(df):
    """Materialise ``df`` as a table in the shared checkpoint folder and read it back.

    Used where one intermediate table feeds several branches of a job: the branches read
    the stored copy instead of recomputing it, and a lost executor only costs a re-read.
    Writing a table computes ``df`` once (an RDD checkpoint would compute it twice unless
    cached) and the copy is columnar, so later readers prune columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
