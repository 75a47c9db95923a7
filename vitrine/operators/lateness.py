"""Arrival classes of view rows under the no-grace rule of the views charts.

Stream time ``S`` for a row is the highest event time (epoch ms) among the
earlier-arriving view rows of the same dimension, any key. A row is on time
if ``t >= S`` (or nothing arrived before it), late if ``t < S <= t + D``
(counted in still-open windows only) and expired if ``S > t + D``.

``S`` is a running maximum in arrival order. A single ordered window would
run in one task, so it is computed in two levels: arrival order is cut into
chunks of consecutive offsets; each row takes the running maximum inside its
chunk, and each chunk takes the maximum of all earlier chunks from a table
with one row per chunk. Offsets are unique but need not be dense, so the
chunk width comes from the offset span and the row count: about
``rows_per_chunk`` rows per chunk on average, and never more rows in a chunk
than its width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.time import epoch_millis, floor_div
from vitrine.operators.filters import VIEW
from vitrine.operators.trailing import DIMENSIONS
from vitrine.operators.windows import WINDOW_MS

ROWS_PER_CHUNK = 1 << 22
ON_TIME, LATE, EXPIRED = "on_time", "late", "expired"


def chunk_width(events: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> int:
    """Offsets per chunk so that chunks hold ``rows_per_chunk`` rows on average."""
    stats = events.agg(
        F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if not stats["n"]:
        return 1
    span = stats["hi"] - stats["lo"] + 1
    chunks = max(1, -(-stats["n"] // rows_per_chunk))
    return max(1, -(-span // chunks))


def with_stream_time(events: DataFrame, dimensions=DIMENSIONS, chunk: int | None = None) -> DataFrame:
    """The view rows of each dimension with ``dimension``, ``key``, ``t`` and ``stream_time`` (null for the first).

    The rows are shuffled once, by chunk; a chunk's highest time is a partial
    aggregate of the input.
    """
    chunk = chunk or chunk_width(events)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dimensions])
    rows = (
        events.where(F.col("event_type") == VIEW)
        .select("*", F.inline(pairs))
        .where(F.col("key").isNotNull())
        .withColumn("t", epoch_millis("event_time"))
        .withColumn("chunk", floor_div("log_offset", chunk))
    )
    earlier = Window.partitionBy("dimension").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # one row per chunk of offsets
    carry = rows.groupBy("dimension", "chunk").agg(F.max("t").alias("chunk_max"))
    carry = carry.select("dimension", "chunk", F.max("chunk_max").over(earlier).alias("carry_max"))
    before = Window.partitionBy("dimension", "chunk").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("inner_max", F.max("t").over(before))
    seen = F.greatest("inner_max", "carry_max")
    return within.join(carry, ["dimension", "chunk"]).withColumn("stream_time", seen)


def _classified(events: DataFrame, window_ms: int, chunk: int | None, dimensions) -> DataFrame:
    t, s = F.col("t"), F.col("stream_time")
    status = (
        F.when(s.isNull() | (t >= s), F.lit(ON_TIME)).when(s <= t + window_ms, F.lit(LATE)).otherwise(F.lit(EXPIRED))
    )
    return with_stream_time(events, dimensions, chunk).withColumn("status", status)


def late_event_status(
    events: DataFrame,
    window_ms: int = WINDOW_MS,
    chunk: int | None = None,
    dimensions=DIMENSIONS,
) -> DataFrame:
    """``(dimension, log_offset, status)`` for every view row of each dimension.

    ``chunk`` fixes the offsets per chunk; by default it is derived from the data.
    """
    return _classified(events, window_ms, chunk, dimensions).select("dimension", "log_offset", "status")


def expired_view_rows(
    events: DataFrame,
    window_ms: int = WINDOW_MS,
    chunk: int | None = None,
    dimensions=DIMENSIONS,
) -> DataFrame:
    """Side output: the full view rows a no-grace stream would drop."""
    classified = _classified(events, window_ms, chunk, dimensions)
    return classified.where(F.col("status") == EXPIRED).select("dimension", *events.columns)


# Reference SQL (DuckDB): one running maximum per dimension in arrival order.
LATE_EVENT_STATUS_SQL = """
WITH v AS (
  SELECT 'category_code' AS dimension, log_offset, epoch_us(event_time) // 1000 AS t
  FROM event_log WHERE event_type = 'view' AND category_code IS NOT NULL
  UNION ALL
  SELECT 'brand', log_offset, epoch_us(event_time) // 1000
  FROM event_log WHERE event_type = 'view' AND brand IS NOT NULL),
s AS (
  SELECT *, max(t) OVER (PARTITION BY dimension ORDER BY log_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
  FROM v)
SELECT dimension, log_offset,
       CASE WHEN s IS NULL OR t >= s THEN 'on_time' WHEN s <= t + 3600000 THEN 'late' ELSE 'expired' END AS status
FROM s
"""
EXPIRED_VIEWS_SQL = f"""
SELECT s.dimension, e.log_offset, e.log_partition, e.ingest_time, e.event_time, e.event_type,
       e.category_code, e.brand, e.user_id, e.price
FROM ({LATE_EVENT_STATUS_SQL}) s JOIN event_log e USING (log_offset)
WHERE s.status = 'expired'
"""
