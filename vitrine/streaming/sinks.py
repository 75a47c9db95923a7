"""Idempotent per-micro-batch folders and the chart topics built on them.

A batch folder is ``<root>/batch_id=<n>``. Spark replays an unfinished batch
with the same id and the same input offsets after a restart, and the
replay overwrites the folder, so each batch's rows land exactly once.
Readers see ``batch_id`` as a column through partition discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vitrine.sources.chart_log import CHART_CHANGELOG_SCHEMA


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch's rows to its own folder, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a folder, with ``batch_id``; empty if none yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)


RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.BinaryType()),
        T.StructField("record_value", T.StringType()),
    ]
)


def publish_records(records: DataFrame, topics_root: str, batch_id: int, topics) -> None:
    """Write chart records ``(topic, record_key, record_value)``, one folder per topic."""
    if len(topics) > 1:
        records = records.persist()
    try:
        for topic in topics:
            rows = records.where(F.col("topic") == topic).select("record_key", "record_value")
            write_batch(rows, f"{topics_root.rstrip('/')}/{topic}", batch_id)
    finally:
        if len(topics) > 1:
            records.unpersist()


def read_published(spark: SparkSession, topics_root: str, topics) -> DataFrame:
    """Published chart records as a chart changelog (``log_offset`` is the batch id).

    One record per key per batch, so the newest batch holds the current value
    and ``chart_compaction`` applies unchanged.
    """
    parts = []
    for topic in topics:
        rows = read_batches(spark, f"{topics_root.rstrip('/')}/{topic}", RECORD_SCHEMA)
        parts.append(
            rows.select(
                F.col("batch_id").alias("log_offset"),
                F.lit(topic).alias("topic"),
                "record_key",
                "record_value",
                F.lit(None).cast("timestamp").alias("publish_time"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[f.name for f in CHART_CHANGELOG_SCHEMA.fields])
