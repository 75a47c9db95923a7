"""Session helpers: scratch space for lineage cuts and stream checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, stream outputs of the query helpers and reliable
    DataFrame checkpoints all live below it, so they survive the loss of an
    executor. Raises when the setting is missing: a machine-local temporary
    folder is never used as a fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def ensure_reliable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below ``checkpoint_root``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/vitrine/{name}-{uuid.uuid4().hex}"


def limit_batches(spark: SparkSession, rows: int = 250) -> None:
    """From now on, this session's Python workers get at most ``rows`` rows at a time.

    Documents are long rows: Spark's default of 10,000 takes tens of megabytes
    for each copy of a batch, in the workers and in the executor. Spark reads
    the setting when a result is computed, which may be long after the call
    that returned it.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= rows:
        spark.conf.set(BATCH_SETTING, str(rows))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 250) -> Iterator[None]:
    """``limit_batches`` for what is computed within this block."""
    before = spark.conf.get(BATCH_SETTING)
    limit_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


# Settings for large batch and streaming runs. Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions and turns joins
# against small measured sides into broadcasts at run time; RocksDB keeps
# the never-expiring per-user stream state off the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # a JSON object repeating a key keeps its last value instead of being malformed
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def cluster_session(app_name: str, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with ``CLUSTER_SETTINGS`` applied where the launcher did not set them.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it per stage. A streaming query keeps the state partition
    count of its first run, so set it before a stream's first start.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.getOrCreate()
    for key, value in CLUSTER_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
