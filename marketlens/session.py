"""Shared storage for jobs that write: derived from ``spark.checkpoint.dir``.

On a cluster that setting names a folder every executor can reach.  Jobs
that materialise tables, checkpoints or stream state place them in a fresh
sub-folder of it, so concurrent runs never share files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as configured for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def sql_string(text: str) -> str:
    """``text`` as a single-quoted Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "marketlens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written to a new folder under ``folder`` and read back: joins are then planned by their true size."""
    path = os.path.join(folder, uuid.uuid4().hex)
    rows.write.mode("error").option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Target bytes per shuffle partition and per input split: large enough that
# task overhead stays small, small enough that a partition fits in memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
INPUT_SPLIT_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at whichever is larger, input / target size or
    three tasks per core; adaptive execution then coalesces small partitions
    and splits skewed ones at run time.  Broadcasts are left to adaptive
    execution's measured-size check.  Streaming state goes to RocksDB, so
    state larger than memory spills to local disk, with checkpoints in the
    shared folder.
    """
    partitions = max(3 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(INPUT_SPLIT_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
