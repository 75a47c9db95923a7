"""The typed event archive: one row per record appended to the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The decoded event as every query sees it, in this order.
EVENT_COLUMNS = [
    "log_offset",
    "event_time",
    "event_type",
    "category_code",
    "brand",
    "user_id",
    "price",
]


def event_log_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/event_log.parquet"


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch read of the archive with the declared schema (never inferred)."""
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(event_log_path(data_dir))


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a Parquet table stored as one file or as a folder of files.

    Files are taken oldest first. A single-file table is followed through its
    folder with a file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_event_log_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 256
) -> DataFrame:
    """Streaming read of the archive with the same declared schema as the batch read.

    The archive is appended in log order, so micro-batches follow ``log_offset``.
    """
    return stream_table(spark, event_log_path(data_dir), EVENT_LOG_SCHEMA, max_files_per_trigger)


def event_source(events: DataFrame) -> DataFrame:
    """The decoded event columns, unchanged: no filtering, trimming or repair."""
    return events.select(*EVENT_COLUMNS)
