"""Row filters that feed each family of queries.

Event types match exactly: case, spaces and tabs matter, so ``VIEW``,
`` view`` and ``purchase\\t`` are neither views nor purchases. Repeated
events are kept each time, as the log carries no event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIEW = "view"
PURCHASE = "purchase"


def require_string_column(df: DataFrame, dim: str) -> None:
    """Refuse a dimension that is not a string column of ``df``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if dim not in fields or not isinstance(fields[dim], T.StringType):
        raise ValueError(f"dimension {dim!r} is not a string column")


def view_events(events: DataFrame, dim: str) -> DataFrame:
    """View events whose dimension is not null; an empty string is a value."""
    require_string_column(events, dim)
    return events.where((F.col("event_type") == VIEW) & F.col(dim).isNotNull())


def active_events(events: DataFrame) -> DataFrame:
    """Events of any type, null or stray included, that carry a user id."""
    return events.where(F.col("user_id").isNotNull())


def purchase_events(events: DataFrame) -> DataFrame:
    """Purchases that carry a user id, at any price (zero, negative, NaN)."""
    return events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull())


def paid_purchase_events(events: DataFrame) -> DataFrame:
    """Purchases with a price above zero.

    Spark orders NaN above every number, so ``NaN > 0`` would hold; NaN is
    excluded explicitly, as are free items and refunds.
    """
    price = F.col("price")
    return purchase_events(events).where((price > 0) & ~F.isnan(price))


# Reference SQL (DuckDB, tables as views under their names) stating what each filter returns.
_EVENT_SELECT = "SELECT log_offset, event_time, event_type, category_code, brand, user_id, price FROM event_log"
EVENT_SOURCE_SQL = _EVENT_SELECT
VIEW_EVENTS_BY_BRAND_SQL = _EVENT_SELECT + " WHERE event_type = 'view' AND brand IS NOT NULL"
ACTIVE_EVENTS_SQL = _EVENT_SELECT + " WHERE user_id IS NOT NULL"
PURCHASE_EVENTS_SQL = _EVENT_SELECT + " WHERE event_type = 'purchase' AND user_id IS NOT NULL"
PAID_PURCHASE_EVENTS_SQL = PURCHASE_EVENTS_SQL + " AND price > 0 AND price - price = 0"
EVENT_TIME_MILLIS_SQL = "SELECT log_offset, epoch_us(event_time) // 1000 AS event_ms FROM event_log"
