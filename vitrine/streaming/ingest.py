"""Continuous ingest: follow the event topic, append typed events, quarantine the rest.

The output is one Parquet table partitioned by ``outcome``: ``event`` rows
form the typed event table and ``rejected`` rows the quarantine. It is
written by Spark's file sink, whose commit log makes each micro-batch
visible exactly once: a batch that fails or is stopped half-way commits
nothing and is redone on restart, and readers of the table (batch or
streaming) only ever see committed batches.

Messages are told apart by ``log_offset``, or, on a topic whose partitions each
number their own messages, by ``PARTITIONED``: partition and offset together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.ingest import decode_messages
from vitrine.sources.event_log import EVENT_COLUMNS, EVENT_LOG_SCHEMA

EVENT, REJECTED = "event", "rejected"
ONE_LOG = ("log_offset",)
PARTITIONED = ("log_partition", "partition_offset")
_EVENT_FIELDS = [name for name in EVENT_COLUMNS if name != "log_offset"]


def ingest_schema(identity=ONE_LOG) -> T.StructType:
    """The columns of the ingest table for messages told apart by ``identity``."""
    types = {field.name: field.dataType for field in EVENT_LOG_SCHEMA.fields} | {"partition_offset": T.LongType()}
    names = [*identity, *_EVENT_FIELDS, "reason", "msg_value", "outcome"]
    return T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])


def ingest_rows(messages: DataFrame, strict: bool = False, identity=ONE_LOG) -> DataFrame:
    """Every message as an event row or a quarantine row, tagged by ``outcome``.

    With ``strict`` the first bad message fails its task, so the micro-batch
    (or batch job) fails without committing anything.
    """
    decoded = decode_messages(messages, identity)
    reason = F.col("reason")
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("message at offset "), F.concat_ws("/", *identity), F.lit(" rejected: "), reason)
        )
        reason = F.when(reason.isNotNull(), failure.cast("string"))
    return decoded.select(
        *identity,
        *_EVENT_FIELDS,
        reason.alias("reason"),
        F.when(F.col("reason").isNotNull(), F.col("msg_value")).alias("msg_value"),
        F.when(F.col("reason").isNull(), F.lit(EVENT)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )


def start_ingest(
    messages: DataFrame,
    out_root: str,
    checkpoint: str,
    strict: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    identity=ONE_LOG,
) -> StreamingQuery:
    """Decode each micro-batch once and append it to the ingest table at ``out_root``.

    The checkpoint holds how far each partition or file of the source was
    read. After a stop, the same call goes on from there.
    """
    writer = (
        ingest_rows(messages, strict, identity)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", out_root)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def _ingest_table(spark: SparkSession, out_root: str, identity) -> DataFrame:
    return spark.read.schema(ingest_schema(identity)).parquet(out_root)


def typed_events(spark: SparkSession, out_root: str, identity=ONE_LOG) -> DataFrame:
    """The typed event table: committed ``event`` rows of the ingest table."""
    return _ingest_table(spark, out_root, identity).where(F.col("outcome") == EVENT).select(*identity, *_EVENT_FIELDS)


def quarantine(spark: SparkSession, out_root: str, identity=ONE_LOG) -> DataFrame:
    """The quarantine: committed ``rejected`` rows with their reason and message."""
    rows = _ingest_table(spark, out_root, identity).where(F.col("outcome") == REJECTED)
    return rows.select(*identity, "reason", "msg_value")


def typed_events_stream(spark: SparkSession, out_root: str) -> DataFrame:
    """Follow the typed event table; only committed micro-batches are read."""
    rows = spark.readStream.schema(ingest_schema()).parquet(out_root)
    return rows.where(F.col("outcome") == EVENT).select(*EVENT_COLUMNS)
