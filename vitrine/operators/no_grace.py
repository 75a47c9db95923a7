"""What the live views charts lose to late events, and how to put them right.

The live counts close a window once stream time passes its end. A view at ``t``
that arrives at stream time ``S`` is therefore only counted in windows that
start at ``max(t, S) - D`` or later, and still at ``t`` or before. That is a
span of window starts, as in the full counts (from ``t - D``), so one running
sum over window starts gives both counts.

A live window exists only if something opened it: a view on time at its end, or
a view just before its start that had not expired, together with a counted view
inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.labels import VIEWS_DIMENSIONS
from vitrine.functions.time import floor_div
from vitrine.operators.charts import views_chart_records
from vitrine.operators.lateness import with_stream_time
from vitrine.operators.trailing import DIMENSIONS
from vitrine.operators.windows import BUCKET_MS, TOP_K, WINDOW_MS, later_buckets


def no_grace_window_counts(
    events: DataFrame,
    window_ms: int = WINDOW_MS,
    dimensions=DIMENSIONS,
    bucket_ms: int = BUCKET_MS,
    chunk: int | None = None,
) -> DataFrame:
    """``(dimension, key, window_start, window_end, views, live_views)`` of every window of the archive.

    ``views`` counts every view of the window. ``live_views`` is what the count
    without grace ends with when the rows arrive in ``log_offset`` order, and 0
    if it never has that window. Views of one key, time and stream time are
    counted before they are shuffled, and a busy key is split over time buckets.
    """
    d, b = window_ms, bucket_ms
    t, c, seen = F.col("t"), F.col("c"), F.col("seen")
    points = (
        with_stream_time(events, dimensions, chunk)
        .select("dimension", "key", "t", F.greatest("t", "stream_time").alias("seen"))
        .groupBy("dimension", "key", "t", "seen")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    counts_live, on_time = seen <= t + d, seen == t
    live = F.when(counts_live, c).otherwise(0)
    none, no = F.lit(0), F.lit(False)

    def entry(bucket: Column, at: Column, starts: bool, opens: Column, c: Column, live: Column) -> Column:
        return F.struct(
            bucket.alias("bucket"),
            at.alias("at"),
            F.lit(starts).alias("starts"),
            opens.alias("opens"),
            c.cast("long").alias("c"),
            live.cast("long").alias("live"),
        )

    first, last = floor_div(t - d, b), floor_div(t + 1, b)
    late = entry(floor_div(seen - d, b), seen - d, False, no, none, live)
    entries = F.concat(
        F.array(
            entry(first, t - d, True, on_time, c, F.when(on_time, c).otherwise(0)),
            entry(last, t + 1, True, counts_live, -c, -live),
        ),
        # A late view joins the live counts later than the full ones.
        F.filter(F.array(late), lambda _: counts_live & ~on_time),
        F.transform(
            later_buckets(first, last), lambda x: entry(x, x * b, False, no, c, F.when(seen - d < x * b, live).otherwise(0))
        ),
    )
    so_far = Window.partitionBy("dimension", "key", "bucket").orderBy("at")
    return (
        points.select("dimension", "key", F.inline(entries))
        .select("*", F.sum("c").over(so_far).alias("views"), F.sum("live").over(so_far).alias("live_views"))
        .where(F.col("starts") & (F.col("views") > 0))
        .groupBy("dimension", "key", "bucket", F.col("at").alias("window_start"))
        .agg(
            F.max("views").alias("views"),
            F.when(F.max("opens"), F.max("live_views")).otherwise(0).cast("long").alias("live_views"),
        )
        .select("dimension", "key", "window_start", (F.col("window_start") + d).alias("window_end"), "views", "live_views")
    )


def restate_late_charts(events: DataFrame, window_ms: int = WINDOW_MS, k: int = TOP_K, chunk: int | None = None) -> DataFrame:
    """The full views charts that differ from the live ones, as ``(topic, record_key, record_value)``.

    A chart differs if a label, rank or count does, or if there is no live one.
    Written over the live records by topic and key, these rows give the charts
    of a full backfill; charts that late events left right are not repeated.
    """
    topics = F.create_map(*[F.lit(x) for topic, dimension in VIEWS_DIMENSIONS.items() for x in (dimension, topic)])
    counts = no_grace_window_counts(events, window_ms, tuple(VIEWS_DIMENSIONS.values()), chunk=chunk)
    chart = Window.partitionBy("topic", "window_start")
    ranks = [
        F.row_number().over(chart.orderBy(F.desc(c), "key")).cast("int").alias(name)
        for c, name in [("views", "rank"), ("live_views", "live_rank")]
    ]
    # Live windows are among the full ones, so equal rows up to k mean equal charts.
    differs = (F.col("live_rank") != F.col("rank")) | (F.col("live_views") != F.col("views"))
    ranked = (
        counts.withColumn("topic", topics[F.col("dimension")])
        .select("topic", "window_start", F.col("key").alias("label"), "views", "live_views", *ranks)
        .where(F.col("rank") <= k)
        .withColumn("differs", F.max(differs).over(chart))
    )
    return views_chart_records(ranked.where("differs").select("topic", "window_start", "rank", "label", "views"))


# Reference SQL (DuckDB): windows enumerated from the points; each view joined with the windows still open for it.
NO_GRACE_WINDOW_COUNTS_SQL = """
WITH v AS (
  SELECT 'category_code' AS dimension, category_code AS key, log_offset, epoch_us(event_time) // 1000 AS t
  FROM event_log WHERE event_type = 'view' AND category_code IS NOT NULL
  UNION ALL
  SELECT 'brand', brand, log_offset, epoch_us(event_time) // 1000
  FROM event_log WHERE event_type = 'view' AND brand IS NOT NULL),
s AS (SELECT *, max(t) OVER (PARTITION BY dimension ORDER BY log_offset) AS seen FROM v),
starts AS (
  SELECT dimension, key, t - 3600000 AS ws, seen = t AS opens FROM s
  UNION ALL
  SELECT dimension, key, t + 1, seen <= t + 3600000 FROM s),
w AS (SELECT dimension, key, ws, bool_or(opens) AS opens FROM starts GROUP BY ALL)
SELECT w.dimension, w.key, w.ws AS window_start, w.ws + 3600000 AS window_end, count(*) AS views,
       CASE WHEN w.opens THEN count(*) FILTER (WHERE s.seen <= w.ws + 3600000) ELSE 0 END AS live_views
FROM w JOIN s ON s.dimension = w.dimension AND s.key = w.key AND s.t BETWEEN w.ws AND w.ws + 3600000
GROUP BY w.dimension, w.key, w.ws, w.opens
"""
