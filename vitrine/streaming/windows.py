"""Sliding-window view counts on a stream, closing windows without grace.

Range frames are not available on streams, so each micro-batch is counted with
the batch plan of ``vitrine.operators.windows``, together with the earlier
points ``(dimension, key, t, count)`` that its windows can still reach. Those
points, and the stream time, are kept beside the stream's checkpoint under the
number of the micro-batch, so that a replay finds the same and replaces its own.

Stream time ``S`` is the highest time of a view in earlier micro-batches. A
window is open while its end is at least ``S``. A row with ``t + D < S`` is
expired and counts nowhere; a late row (``t < S``) counts only in windows that
are still open, so its own (closed) left window is never created. Points older
than ``S - D - 1`` can no longer reach an open window and are not kept.

Parity with the batch counts is exact when input arrives in time order;
otherwise lateness is judged per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.labels import VIEWS_DIMENSIONS
from vitrine.functions.time import MILLIS_PER_DAY, epoch_millis, floor_div
from vitrine.operators.charts import views_chart_records
from vitrine.operators.filters import VIEW, require_string_column
from vitrine.operators.windows import (
    BUCKET_MS,
    TOP_K,
    WINDOW_MS,
    dimension_points,
    top_k_per_window,
    window_counts_from_points,
)
from vitrine.streaming.changelog import current_values
from vitrine.streaming.sinks import batch_folder, publish_records, read_batches, write_batch

SERIES = ["dimension", "key"]
CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("window_day", T.LongType()),
    ]
)
POINT_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("c", T.LongType()),
        T.StructField("day", T.LongType()),
    ]
)


def _stream_time(spark: SparkSession, state_root: str, batch_id: int) -> int | None:
    """The highest time of a view before this micro-batch; none if there was no view."""
    if batch_id == 0:
        return None
    return spark.read.schema("stream_time long").parquet(batch_folder(f"{state_root}/clock", batch_id - 1)).first()[0]


def _keep_state(events: DataFrame, points: DataFrame, dims, before: int | None, state_root: str, batch_id: int, window_ms: int) -> None:
    """Store the stream time after this micro-batch, and its points that later windows can reach."""
    views = events.where((F.col("event_type") == VIEW) & F.coalesce(*dims).isNotNull())
    times = [before, views.agg(F.max(epoch_millis("event_time"))).first()[0]]
    after = max((x for x in times if x is not None), default=None)
    if after is not None:
        points = points.where(F.col("t") >= after - window_ms - 1)
    points.withColumn("day", floor_div("t", MILLIS_PER_DAY)).write.mode("overwrite").partitionBy("day").parquet(
        batch_folder(f"{state_root}/points", batch_id)
    )
    clock = events.sparkSession.range(0, 1, 1, 1).select(F.lit(after).cast("long").alias("stream_time"))
    write_batch(clock, f"{state_root}/clock", batch_id)


def changed_window_counts(
    events: DataFrame, dims, state_root: str, batch_id: int, window_ms: int = WINDOW_MS
) -> DataFrame:
    """``(dimension, key, window_start, window_end, views)`` of the open windows that a micro-batch changes.

    ``dims`` are counted in one pass. Windows between two new views of a key may
    be among them unchanged, with their current count.
    """
    spark = events.sparkSession
    t, bucket = F.col("t"), max(BUCKET_MS, window_ms)
    before = _stream_time(spark, state_root, batch_id)
    points = dimension_points(events, dims)
    if before is not None:
        points = points.where(t >= before - window_ms)  # expired rows count nowhere
    _keep_state(events, points, dims, before, state_root, batch_id, window_ms)
    if before is None:
        return window_counts_from_points(points, window_ms, bucket, groups=SERIES)
    oldest = before - window_ms - 1
    earlier = (
        read_batches(spark, f"{state_root}/points", POINT_SCHEMA)
        .where((F.col("day") >= oldest // MILLIS_PER_DAY) & (t >= oldest) & (F.col("batch_id") < batch_id))
        .select(*SERIES, "t", "c")
    )
    spans = points.groupBy(*SERIES).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    known = points.unionByName(earlier.join(spans, SERIES, "left_semi")).groupBy(*SERIES, "t").agg(F.sum("c").alias("c"))
    return (
        window_counts_from_points(known, window_ms, bucket, groups=SERIES)
        .where(F.col("window_end") >= before)
        .join(spans, SERIES)
        .where((F.col("window_end") >= F.col("first")) & (F.col("window_start") <= F.col("last")))
        .drop("first", "last")
    )


def _window_changelog(spark: SparkSession, counts_root: str) -> DataFrame:
    return read_batches(spark, counts_root, CHANGELOG_SCHEMA)


def current_window_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Latest count of every window from the window-count changelog."""
    log = _window_changelog(spark, counts_root).drop("window_day")
    return current_values(log, ["dimension", "key", "window_start"])


def _start(events: DataFrame, dims, handle, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    for dim in dims:
        require_string_column(events, dim)
    writer = (
        events.select("event_time", "event_type", *dims)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def _log_changes(batch: DataFrame, dims, counts_root: str, checkpoint: str, batch_id: int, window_ms: int) -> None:
    """Append a micro-batch's window counts to the changelog, partitioned by day of window start.

    Only windows that are still open have a day: closed ones never change again,
    so a replay of a long archive does not write files for each of its days.
    """
    state_root = f"{checkpoint}/windows"
    updates = changed_window_counts(batch, dims, state_root, batch_id, window_ms)
    is_open = F.col("window_end") >= F.lit(_stream_time(batch.sparkSession, state_root, batch_id + 1)).cast("long")
    day = F.when(is_open, floor_div("window_start", MILLIS_PER_DAY))
    updates.withColumn("window_day", day).write.mode("overwrite").partitionBy("window_day").parquet(
        batch_folder(counts_root, batch_id)
    )


def start_window_counts(
    events: DataFrame,
    dims,
    counts_root: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the window-count changelog current for one dimension column or several."""
    dims = [dims] if isinstance(dims, str) else list(dims)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _log_changes(batch, dims, counts_root, checkpoint, batch_id, window_ms)

    return _start(events, dims, handle, checkpoint, available_now, processing_time)


def _counts_to_chart(spark: SparkSession, counts_root: str, batch_id: int, dimension: str) -> DataFrame:
    """Current counts of all windows of a dimension that start where the micro-batch changed one.

    Those were open before, so of earlier micro-batches only the open windows of
    the days touched are read back (a handful), not the whole history.
    """
    own = F.col("dimension") == dimension
    updates = spark.read.schema(CHANGELOG_SCHEMA).parquet(batch_folder(counts_root, batch_id)).where(own)
    if batch_id > 0:
        touched = updates.select("window_start").distinct()
        days = [r[0] for r in touched.select(floor_div("window_start", MILLIS_PER_DAY)).distinct().collect()]
        earlier = (
            _window_changelog(spark, counts_root)
            .where(F.col("window_day").isin(days) & (F.col("batch_id") < batch_id) & own)
            .join(touched, "window_start", "left_semi")
        )
        history = earlier.unionByName(updates.withColumn("batch_id", F.lit(batch_id).cast("long")))
        updates = current_values(history, ["key", "window_start"])
    return updates.select("key", "window_start", "views")


def start_views_chart(
    events: DataFrame,
    topics,
    topics_root: str,
    counts_root: str,
    checkpoint: str,
    window_ms: int = WINDOW_MS,
    k: int = TOP_K,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep window counts as a changelog and refresh the chart of every touched window start.

    ``topics`` are views chart topics (``category_views``, ``brand_views``);
    all of them are kept by this one query.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    dims = [VIEWS_DIMENSIONS[t] for t in topics]

    def handle(batch: DataFrame, batch_id: int) -> None:
        _log_changes(batch, dims, counts_root, checkpoint, batch_id, window_ms)
        for topic, dimension in zip(topics, dims, strict=True):
            counts = _counts_to_chart(batch.sparkSession, counts_root, batch_id, dimension)
            publish_records(views_chart_records(top_k_per_window(counts, k), topic), topics_root, batch_id, [topic])

    return _start(events, dims, handle, checkpoint, available_now, processing_time)
