"""Session helpers: building a session for scripts and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "civic_reports", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect (UTC, adaptive execution on).

    Under ``spark-submit`` the cluster's master and shuffle settings are kept; a plain Python run
    with no master configured gets ``local[*]``.
    """
    from pyspark import SparkConf

    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    elif master is not None and master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = "8"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names a folder every executor can reach, and it is read from the
    session.  Only when it is unset (a local run or a test) is ``fallback`` installed.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a session on one machine without the setting gets a temporary one.

    On a cluster the setting is required, since executors can't read each other's temporary folders.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        return checkpoint_dir(spark, tempfile.mkdtemp(prefix="civic-reports-"))
    return checkpoint_dir(spark)


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there.

    It is computed once, outlives its executors, and is computed anew by the next call, so a job
    always sees the present files.  Spark deletes the written copy when the result is no longer used.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
