"""Streaming jobs over a data folder, run to completion and read back.

Each function starts its streaming queries with an ``availableNow`` trigger
over the folder's tables, waits for them, and returns the published or
current result as a DataFrame. Outputs and checkpoints go to a fresh folder
below ``spark.checkpoint.dir``. The ``start_*`` functions in
``vitrine.streaming`` run the same queries continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.labels import (
    BRAND_VIEWS,
    CATEGORY_VIEWS,
    CHART_TOPICS,
    DECILE,
    HOURLY_USERS,
    PURCHASE_FREQUENCY,
)
from vitrine.functions.records import long_from_key
from vitrine.operators.charts import chart_compaction, chart_series_rows
from vitrine.session import scratch_path
from vitrine.sources import read_event_log_stream, read_wire_messages_stream
from vitrine.sources.event_log import EVENT_COLUMNS
from vitrine.sources.wire import read_partitioned_messages_stream
from vitrine.streaming.aggregates import hourly_users_stream, purchase_counts_stream, user_spend_stream
from vitrine.streaming.app import ALL_VIEWS, DASHBOARD_CHARTS, start_chart
from vitrine.streaming.changelog import current_values, start_changelog
from vitrine.streaming.ingest import PARTITIONED, quarantine, start_ingest, typed_events, typed_events_stream
from vitrine.streaming.sinks import read_batches, read_published
from vitrine.streaming.windows import current_window_counts, start_window_counts


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_log_stream(spark, data_dir).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- ingest


def _ingest(spark: SparkSession, data_dir: str, root: str) -> None:
    _wait(
        start_ingest(
            read_wire_messages_stream(spark, data_dir), f"{root}/ingest", f"{root}/ingest-checkpoint"
        )
    )


def stream_ingest_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event table kept by the continuous ingest of the raw topic."""
    root = scratch_path(spark, "stream-ingest")
    _ingest(spark, data_dir, root)
    return typed_events(spark, f"{root}/ingest")


def stream_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine kept by the continuous ingest: every message that is not an event."""
    root = scratch_path(spark, "stream-ingest")
    _ingest(spark, data_dir, root)
    return quarantine(spark, f"{root}/ingest")


# ---------------------------------------------------------------- chart applications


def _chart_rows(spark: SparkSession, topics_root: str, topics) -> DataFrame:
    return chart_series_rows(read_published(spark, topics_root, topics))


def _start_chart(kind: str, events: DataFrame, root: str):
    return start_chart(kind, events, root)


def _app(spark: SparkSession, data_dir: str, kinds, root: str) -> None:
    """Decode the raw topic once into the typed table, then keep the charts current from it."""
    _ingest(spark, data_dir, root)
    for kind in kinds:
        _wait(_start_chart(kind, typed_events_stream(spark, f"{root}/ingest"), root))


def hourly_users_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly active users chart kept current from the raw topic: the last published 24 counts."""
    root = scratch_path(spark, "hourly-users-app")
    _app(spark, data_dir, [HOURLY_USERS], root)
    rows = _chart_rows(spark, f"{root}/topics", [HOURLY_USERS])
    return rows.select(F.col("label").alias("hour"), F.col("value").alias("users"))


def purchase_frequency_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase frequency chart kept current from the raw topic: the last published 4 buckets."""
    root = scratch_path(spark, "purchase-frequency-app")
    _app(spark, data_dir, [PURCHASE_FREQUENCY], root)
    rows = _chart_rows(spark, f"{root}/topics", [PURCHASE_FREQUENCY])
    return rows.select("position", "label", F.col("value").alias("users"))


def decile_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile chart kept current from the raw topic: the last published 10 bars, if any."""
    root = scratch_path(spark, "decile-app")
    _app(spark, data_dir, [DECILE], root)
    rows = _chart_rows(spark, f"{root}/topics", [DECILE])
    return rows.select(F.col("position").alias("decile"), "label", F.col("value").alias("customers"))


def _views_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "topic",
        long_from_key(F.col("record_key")).alias("window_start"),
        (F.col("position") + 1).alias("rank"),
        "label",
        F.col("value").alias("views"),
    )


def category_views_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category views charts kept current from the raw topic, as tidy rank rows."""
    root = scratch_path(spark, "category-views-app")
    _app(spark, data_dir, [CATEGORY_VIEWS], root)
    return _views_rows(_chart_rows(spark, f"{root}/topics", [CATEGORY_VIEWS])).drop("topic")


def brand_views_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand views charts kept current from the raw topic, as tidy rank rows."""
    root = scratch_path(spark, "brand-views-app")
    _app(spark, data_dir, [BRAND_VIEWS], root)
    return _views_rows(_chart_rows(spark, f"{root}/topics", [BRAND_VIEWS])).drop("topic")


def dashboard_app_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five charts kept current from one decode of the raw topic: current records."""
    root = scratch_path(spark, "dashboard-app")
    _app(spark, data_dir, DASHBOARD_CHARTS, root)
    current = chart_compaction(read_published(spark, f"{root}/topics", CHART_TOPICS))
    return current.select("topic", "record_key", "record_value")


# ---------------------------------------------------------------- streams over the archive


def _changelog_of(spark: SparkSession, data_dir: str, name: str, build) -> str:
    """Run ``build`` over the archive stream as an update changelog; returns its folder."""
    root = scratch_path(spark, name)
    _wait(start_changelog(build(_archive_stream(spark, data_dir)), f"{root}/changelog", f"{root}/checkpoint"))
    return root


def stream_hourly_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exact distinct users per UTC hour over the archive stream."""
    root = _changelog_of(spark, data_dir, "stream-hourly-users", hourly_users_stream)
    schema = T.StructType([T.StructField("hour", T.StringType()), T.StructField("users", T.LongType())])
    return current_values(read_batches(spark, f"{root}/changelog", schema), ["hour"])


def stream_purchase_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lifetime purchase count per user over the archive stream."""
    root = _changelog_of(spark, data_dir, "stream-purchase-counts", purchase_counts_stream)
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("purchases", T.LongType())])
    return current_values(read_batches(spark, f"{root}/changelog", schema), ["user_id"])


def stream_user_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exact lifetime spend per paying customer over the archive stream."""
    root = _changelog_of(spark, data_dir, "stream-user-spend", user_spend_stream)
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("spend", T.DecimalType(38, 2))])
    return current_values(read_batches(spark, f"{root}/changelog", schema), ["user_id"])


def stream_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update stream of running purchase counts, under each micro-batch number."""
    root = _changelog_of(spark, data_dir, "stream-changelog", purchase_counts_stream)
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("purchases", T.LongType())])
    return read_batches(spark, f"{root}/changelog", schema)


def _archive_charts(spark: SparkSession, data_dir: str, kinds, root: str, restarts: int = 0) -> None:
    for _ in range(restarts + 1):
        for kind in kinds:
            _wait(_start_chart(kind, _archive_stream(spark, data_dir), root))


def stream_purchase_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase frequency chart refreshed after each micro-batch of the archive stream."""
    root = scratch_path(spark, "stream-purchase-frequency")
    _archive_charts(spark, data_dir, [PURCHASE_FREQUENCY], root)
    rows = _chart_rows(spark, f"{root}/topics", [PURCHASE_FREQUENCY])
    return rows.select("position", "label", F.col("value").alias("users"))


def stream_spend_deciles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile chart refreshed after each micro-batch of the archive stream."""
    root = scratch_path(spark, "stream-spend-deciles")
    _archive_charts(spark, data_dir, [DECILE], root)
    rows = _chart_rows(spark, f"{root}/topics", [DECILE])
    return rows.select(F.col("position").alias("decile"), "label", F.col("value").alias("customers"))


def stream_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three single-key chart jobs, stopped and restarted, then their published values."""
    root = scratch_path(spark, "stream-resume")
    kinds = [HOURLY_USERS, PURCHASE_FREQUENCY, DECILE]
    _archive_charts(spark, data_dir, kinds, root, restarts=1)
    rows = _chart_rows(spark, f"{root}/topics", kinds)
    position = F.when(F.col("topic") == HOURLY_USERS, F.col("label").cast("int")).otherwise(F.col("position"))
    return rows.select("topic", position.alias("position"), "label", "value")


def stream_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current brand window counts kept by the no-grace window stream."""
    root = scratch_path(spark, "stream-window-counts")
    _wait(start_window_counts(_archive_stream(spark, data_dir), ["brand"], f"{root}/counts", f"{root}/checkpoint"))
    return current_window_counts(spark, f"{root}/counts").drop("dimension")


def stream_top_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current category and brand charts refreshed from the window-count streams."""
    root = scratch_path(spark, "stream-top-views")
    _archive_charts(spark, data_dir, [ALL_VIEWS], root)
    return _views_rows(_chart_rows(spark, f"{root}/topics", [CATEGORY_VIEWS, BRAND_VIEWS]))


def partitioned_ingest(spark: SparkSession, messages_path: str, root: str, max_files_per_trigger: int | None = 256) -> DataFrame:
    """The typed events below ``root``, after taking in all new files of a partitioned topic.

    Messages are identified by partition and offset. A further call with the
    same ``root`` takes in only what came since; ``quarantine`` reads the rest.
    """
    messages = read_partitioned_messages_stream(spark, messages_path, max_files_per_trigger)
    _wait(start_ingest(messages, f"{root}/ingest", f"{root}/checkpoint", identity=PARTITIONED))
    return typed_events(spark, f"{root}/ingest", PARTITIONED)
