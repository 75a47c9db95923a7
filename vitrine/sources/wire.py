"""Raw messages of the event topic, as read from the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.event_log import stream_table

WIRE_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("append_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

# A topic whose partitions each number their own messages from 0.
PARTITIONED_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("msg_value", T.StringType()),
    ]
)


def read_partitioned_messages_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = 256
) -> DataFrame:
    """Streaming read of a folder of captured messages, in any order of partitions."""
    return stream_table(spark, path, PARTITIONED_MESSAGES_SCHEMA, max_files_per_trigger)


def wire_messages_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/wire_messages.parquet"


def read_wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch read of the captured topic with the declared schema."""
    return spark.read.schema(WIRE_MESSAGES_SCHEMA).parquet(wire_messages_path(data_dir))


def read_wire_messages_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 256
) -> DataFrame:
    """Streaming read of captured topic files, oldest first."""
    return stream_table(spark, wire_messages_path(data_dir), WIRE_MESSAGES_SCHEMA, max_files_per_trigger)


def read_kafka_messages_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = "log-data", **options: str
) -> DataFrame:
    """Follow the live event topic, shaped like ``WIRE_MESSAGES_SCHEMA``.

    Needs the ``spark-sql-kafka`` connector on the classpath. Keys and values
    are decoded as UTF-8 text; the broker timestamp becomes ``append_time``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("append_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
