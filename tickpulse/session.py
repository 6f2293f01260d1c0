"""Session settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All buckets, dates and folders are UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or land intermediate tables write below it, never
    to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/tickpulse/{job}/{uuid.uuid4().hex}"


def scale_settings(input_bytes: int, executor_cores: int,
                   target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for ``input_bytes`` of raw tables.

    Shuffle partitions aim at ``target_partition_bytes`` each (at least two
    waves of the cluster's cores) so partitions fit executor memory; AQE
    then coalesces small ones and splits skewed join partitions.
    """
    partitions = max(2 * executor_cores, input_bytes // target_partition_bytes)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
    }
