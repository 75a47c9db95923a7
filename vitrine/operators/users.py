"""Distinct active users per UTC hour of day, over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.time import utc_hour_label
from vitrine.operators.filters import active_events


def event_hour_label(events: DataFrame) -> DataFrame:
    """``(log_offset, hour)``: the UTC hour of each event as '00'..'23'."""
    return events.select("log_offset", utc_hour_label("event_time").alias("hour"))


def hourly_distinct_users(events: DataFrame) -> DataFrame:
    """Exact distinct user ids per UTC hour of day; only hours with activity.

    All dates fold into the same 24 hours. Spark plans the distinct count as a
    map-side de-duplication of ``(hour, user_id)`` followed by a shuffle on
    that pair, so a very active user costs one row per hour per task.
    """
    active = active_events(events).select(utc_hour_label("event_time").alias("hour"), "user_id")
    return active.groupBy("hour").agg(F.count_distinct("user_id").alias("users"))


def _all_hours(spark: SparkSession) -> DataFrame:
    return spark.range(24).select(F.format_string("%02d", F.col("id").cast("int")).alias("hour"))


def fill_hours(per_hour: DataFrame, value: str) -> DataFrame:
    """Exactly 24 rows, '00' to '23', with 0 where an hour has no row.

    ``per_hour`` has at most 24 rows by construction, so it is broadcast.
    """
    hours = _all_hours(per_hour.sparkSession)
    return (
        hours.join(F.broadcast(per_hour), "hour", "left")
        .select("hour", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value))
    )


def hourly_users(events: DataFrame) -> DataFrame:
    """The hourly active users chart rows: all 24 hours, zero-filled."""
    return fill_hours(hourly_distinct_users(events), "users")


def approx_hourly_users(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct users per hour with a HyperLogLog++ sketch per hour.

    Memory per hour is fixed by ``relative_sd`` (about 16k registers at 1%),
    sketches merge order-independently, so the estimate does not depend on
    partitioning, and an hour with no users is exactly 0.
    """
    active = active_events(events).select(utc_hour_label("event_time").alias("hour"), "user_id")
    per_hour = active.groupBy("hour").agg(
        F.approx_count_distinct("user_id", relative_sd).alias("users")
    )
    return fill_hours(per_hour, "users")


# Reference SQL (DuckDB) for the hourly users queries.
_HOUR_SQL = "lpad(((epoch_us(event_time) // 3600000000) % 24)::VARCHAR, 2, '0')"
EVENT_HOUR_LABEL_SQL = f"SELECT log_offset, {_HOUR_SQL} AS hour FROM event_log"
HOURLY_DISTINCT_USERS_SQL = f"""
SELECT {_HOUR_SQL} AS hour, count(DISTINCT user_id) AS users
FROM event_log WHERE user_id IS NOT NULL GROUP BY 1
"""
HOURLY_USERS_SQL = f"""
WITH hours AS (SELECT lpad(range::VARCHAR, 2, '0') AS hour FROM range(24)),
     seen AS (SELECT DISTINCT {_HOUR_SQL} AS hour, user_id FROM event_log WHERE user_id IS NOT NULL)
SELECT hours.hour, count(seen.user_id)::BIGINT AS users
FROM hours LEFT JOIN seen ON seen.hour = hours.hour GROUP BY hours.hour
"""
