"""Session helpers.

Jobs never create their own session; they take the caller's.  ``local_session``
is for tests, benchmarks and laptops.  ``scratch_dir`` returns the shared
folder named by ``spark.checkpoint.dir`` so that jobs write intermediate
tables where every executor (and a restarted driver) can see them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "fundlake") -> SparkSession:
    """A local session configured like the cluster profile, minus the size."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        # Only for local runs: a cluster names its shared folder itself.
        path = tempfile.mkdtemp(prefix="fundlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    It is removed when the application ends.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job")
    path = f"{base.rstrip('/')}/fundlake/{purpose}/{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def scale_settings(input_bytes: int, executor_cores: int, executors: int,
                   partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that keep tasks near ``partition_bytes`` at a given input size.

    Scan splits are capped at ``partition_bytes``; the initial shuffle
    partition count covers the input at that size and is at least twice the
    cluster's task slots (AQE then coalesces small partitions and splits
    skewed ones at run time).  For 100 TB on 1,000 executors of 8 cores this
    gives about 400,000 shuffle partitions of 256 MB.
    """
    slots = max(1, executor_cores * executors)
    shuffle = max(2 * slots, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
