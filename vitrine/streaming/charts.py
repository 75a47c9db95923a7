"""Streaming chart jobs: keep each chart published and current.

Each job keeps its running aggregate in Spark's state store and, after every
micro-batch, publishes the whole (small) chart under that batch id, keyed
``all`` on its topic. Replays overwrite the same batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.labels import DECILE, HOURLY_USERS, PURCHASE_FREQUENCY, decile_label
from vitrine.operators.charts import single_chart, single_chart_records
from vitrine.operators.purchases import frequency_bucket_table
from vitrine.operators.spend import decile_sizes
from vitrine.operators.users import fill_hours
from vitrine.streaming.aggregates import (
    customer_count_stream,
    frequency_bucket_stream,
    hourly_users_stream,
)
from vitrine.streaming.sinks import publish_records


def _start(agg: DataFrame, handle, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def hourly_users_rows(counts: DataFrame) -> DataFrame:
    """24 chart rows from the running ``(hour, users)`` table."""
    return fill_hours(counts, "users")


def purchase_frequency_rows(per_bucket: DataFrame) -> DataFrame:
    """4 chart rows from the running ``(position, users)`` table."""
    buckets = frequency_bucket_table(per_bucket.sparkSession).select("position", "label")
    return buckets.join(F.broadcast(per_bucket), "position", "left").select(
        "position", "label", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def decile_rows(count: DataFrame) -> DataFrame:
    """10 chart rows from the running customer count; none while it is 0."""
    rows = count.where(F.col("n") > 0).select(F.inline(decile_sizes(F.col("n"))))
    return rows.select("decile", decile_label(F.col("decile")).alias("label"), "customers")


def start_hourly_users_chart(
    events: DataFrame, topics_root: str, checkpoint: str, available_now: bool = True, processing_time=None
) -> StreamingQuery:
    def handle(counts: DataFrame, batch_id: int) -> None:
        rows = hourly_users_rows(counts)
        chart = single_chart(rows, HOURLY_USERS, F.col("hour"), F.col("hour"), F.col("users"))
        publish_records(single_chart_records(chart), topics_root, batch_id, [HOURLY_USERS])

    return _start(hourly_users_stream(events), handle, checkpoint, available_now, processing_time)


def start_purchase_frequency_chart(
    events: DataFrame, topics_root: str, checkpoint: str, available_now: bool = True, processing_time=None
) -> StreamingQuery:
    def handle(per_bucket: DataFrame, batch_id: int) -> None:
        rows = purchase_frequency_rows(per_bucket)
        chart = single_chart(rows, PURCHASE_FREQUENCY, F.col("position"), F.col("label"), F.col("users"))
        publish_records(single_chart_records(chart), topics_root, batch_id, [PURCHASE_FREQUENCY])

    return _start(frequency_bucket_stream(events), handle, checkpoint, available_now, processing_time)


def start_decile_chart(
    events: DataFrame, topics_root: str, checkpoint: str, available_now: bool = True, processing_time=None
) -> StreamingQuery:
    def handle(count: DataFrame, batch_id: int) -> None:
        rows = decile_rows(count)
        chart = single_chart(rows, DECILE, F.col("decile"), F.col("label"), F.col("customers"))
        publish_records(single_chart_records(chart), topics_root, batch_id, [DECILE])

    return _start(customer_count_stream(events), handle, checkpoint, available_now, processing_time)
