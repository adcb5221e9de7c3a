"""Session settings the jobs rely on, and the shared folder they write work tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Landing times are UTC wall-clock values; every job reads and writes them in UTC.
_REQUIRED = {"spark.sql.session.timeZone": "UTC"}

# Sensible defaults, applied only where the session has no value of its own.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and enable adaptive execution unless set otherwise."""
    for key, value in _REQUIRED.items():
        spark.conf.set(key, value)
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or what ``setCheckpointDir`` was given.

    Jobs that need to store intermediate tables or cut lineage write below it, so the
    data survives the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/ledgerlake/{name}/{uuid.uuid4().hex}"
