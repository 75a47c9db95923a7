"""Builders for small made-up event tables used by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.event_log import EVENT_COLUMNS, EVENT_LOG_SCHEMA


def at(text: str) -> datetime:
    """An instant from ISO text; a bare time means 2024-01-01 in UTC."""
    if len(text) <= 12:
        text = "2024-01-01T" + text
    dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def events(spark: SparkSession, rows) -> DataFrame:
    """Rows of (event_time, event_type, category_code, brand, user_id, price); offsets in order."""
    full = []
    for i, (t, etype, cat, brand, user, price) in enumerate(rows):
        when = at(t)
        full.append((i, i % 12, when, when, etype, cat, brand, user, float(price)))
    return spark.createDataFrame(full, EVENT_LOG_SCHEMA).select(*EVENT_COLUMNS)


def ms(text: str) -> int:
    return int(at(text).timestamp() * 1000)
