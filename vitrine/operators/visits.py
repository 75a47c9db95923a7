"""When users come to the shop: their visits, and the days on which they return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.time import MICROS_PER_MILLI, MILLIS_PER_DAY, floor_div
from vitrine.operators.filters import PURCHASE, active_events

SESSION_GAP_MS = 1_800_000


def user_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(user_id, session_start, session_end, events, purchases)``, one row per visit.

    A visit ends when the user does nothing for more than ``gap_ms``. Events in
    one time slot as long as the gap always belong together, so each task first
    adds them up; only slots are put in order and joined to visits. A user has
    at most one row per slot then, however many events they sent.
    """
    gap = gap_ms * MICROS_PER_MILLI
    slots = active_events(events).groupBy("user_id", floor_div(F.unix_micros("event_time"), gap).alias("slot")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (
        slots.withColumn("starts", F.coalesce(pause > gap, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("starts").over(in_order))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session")
    )


def user_retention(events: DataFrame) -> DataFrame:
    """``(cohort_day, days_since, users, cohort_users)``: who comes back after their first day.

    A cohort is all users first seen on one UTC day. A user's days are gathered
    as a set, at most one entry per day of history.
    """
    day = floor_div(F.unix_micros("event_time"), MILLIS_PER_DAY * MICROS_PER_MILLI).cast("int")
    days = active_events(events).groupBy("user_id").agg(F.collect_set(day).alias("days"))
    first = F.array_min("days").alias("first")
    returns = (
        days.select(first, F.explode("days").alias("day"))
        .groupBy("first", (F.col("day") - F.col("first")).alias("days_since"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    on_first_day = F.max(F.when(F.col("days_since") == 0, F.col("users")))
    return returns.select(
        F.date_from_unix_date("first").alias("cohort_day"),
        "days_since",
        "users",
        on_first_day.over(Window.partitionBy("first")).alias("cohort_users"),
    )


# Reference SQL (DuckDB) for visits and returns.
USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, event_time, event_type,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
  FROM event_log WHERE user_id IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR epoch_us(event_time) - epoch_us(before) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_time) AS session
  FROM e
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, session
"""
USER_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS day
  FROM event_log WHERE user_id IS NOT NULL
), c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day::DATE AS cohort_day, (day::DATE - cohort_day::DATE)::INTEGER AS days_since, count(*) AS users,
       any_value(cohort_users) AS cohort_users
FROM d JOIN c USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2
"""
