"""Records of the five chart topics, as a consumer of those topics reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHART_CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("record_value", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)


def chart_changelog_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/chart_changelog.parquet"


def read_chart_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CHART_CHANGELOG_SCHEMA).parquet(chart_changelog_path(data_dir))
