"""The dashboard application: decode the event topic once, keep all five charts current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.labels import BRAND_VIEWS, CATEGORY_VIEWS, DECILE, HOURLY_USERS, PURCHASE_FREQUENCY
from vitrine.sources import read_kafka_messages_stream, read_wire_messages_stream
from vitrine.streaming.charts import start_decile_chart, start_hourly_users_chart, start_purchase_frequency_chart
from vitrine.streaming.ingest import start_ingest, typed_events_stream
from vitrine.streaming.windows import start_views_chart


# Both views charts kept by one stream (one read of the events, one state).
ALL_VIEWS = "views"
DASHBOARD_CHARTS = (ALL_VIEWS, HOURLY_USERS, PURCHASE_FREQUENCY, DECILE)


def start_chart(kind: str, events: DataFrame, root: str, available_now: bool = True, processing_time=None) -> StreamingQuery:
    """Start the streaming job of one chart topic, or of both views charts (``views``), below ``root``."""
    topics_root, ckpt = f"{root}/topics", f"{root}/checkpoints/{kind}"
    options = {"available_now": available_now, "processing_time": processing_time}
    if kind == HOURLY_USERS:
        return start_hourly_users_chart(events, topics_root, ckpt, **options)
    if kind == PURCHASE_FREQUENCY:
        return start_purchase_frequency_chart(events, topics_root, ckpt, **options)
    if kind == DECILE:
        return start_decile_chart(events, topics_root, ckpt, **options)
    if kind in (CATEGORY_VIEWS, BRAND_VIEWS, ALL_VIEWS):
        topics = [CATEGORY_VIEWS, BRAND_VIEWS] if kind == ALL_VIEWS else [kind]
        return start_views_chart(events, topics, topics_root, f"{root}/window-counts/{kind}", ckpt, **options)
    raise ValueError(f"unknown chart {kind!r}")


def start_dashboard_app(
    spark: SparkSession,
    data_dir: str | None,
    root: str,
    kinds=DASHBOARD_CHARTS,
    processing_time: str = "10 seconds",
    bootstrap_servers: str | None = None,
    topic: str = "log-data",
) -> list[StreamingQuery]:
    """Continuous run: the ingest stream plus one stream per chart, reading the typed table.

    Messages come from the live ``topic`` when ``bootstrap_servers`` is given,
    else from the captured topic files in ``data_dir``.
    """
    messages = (
        read_kafka_messages_stream(spark, bootstrap_servers, topic)
        if bootstrap_servers
        else read_wire_messages_stream(spark, data_dir)
    )
    ingest = start_ingest(
        messages,
        f"{root}/ingest",
        f"{root}/checkpoints/ingest",
        available_now=False,
        processing_time=processing_time,
    )
    ingest.processAllAvailable()  # the typed table exists before the charts follow it
    charts = [
        start_chart(kind, typed_events_stream(spark, f"{root}/ingest"), root, False, processing_time)
        for kind in kinds
    ]
    return [ingest, *charts]
