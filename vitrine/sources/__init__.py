"""Declared schemas and readers for the three tables of the clickstream."""

from vitrine.sources.chart_log import CHART_CHANGELOG_SCHEMA, read_chart_changelog
from vitrine.sources.event_log import (
    EVENT_COLUMNS,
    EVENT_LOG_SCHEMA,
    event_source,
    read_event_log,
    read_event_log_stream,
)
from vitrine.sources.wire import (
    WIRE_MESSAGES_SCHEMA,
    read_kafka_messages_stream,
    read_wire_messages,
    read_wire_messages_stream,
)

__all__ = [
    "CHART_CHANGELOG_SCHEMA",
    "EVENT_COLUMNS",
    "EVENT_LOG_SCHEMA",
    "WIRE_MESSAGES_SCHEMA",
    "event_source",
    "read_chart_changelog",
    "read_event_log",
    "read_event_log_stream",
    "read_kafka_messages_stream",
    "read_wire_messages",
    "read_wire_messages_stream",
]
