"""Trailing-hour leaderboards at a fixed step, for categories and brands.

Unlike the charts per exact window start, every key competes here: at each
anchor ``e`` (a multiple of the step with at least one view in
``[e - D, e]``) each key counts its views in that closed interval.

A view at ``t`` belongs to the anchors ``ceil(t / step)`` to
``floor((t + D) / step)``; views with the same first and last anchor are
summed before that range is expanded, so the expansion costs at most two
rows per key and step, not one row per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.time import epoch_millis, floor_div
from vitrine.operators.filters import VIEW
from vitrine.operators.windows import TOP_K, WINDOW_MS

STEP_MS = 300_000
DIMENSIONS = ("category_code", "brand")


def dimension_views(events: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """``(dimension, key, t)``: one scan, one row per view and non-null dimension."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dimensions])
    return (
        events.where(F.col("event_type") == VIEW)
        .select(epoch_millis("event_time").alias("t"), F.explode(pairs).alias("p"))
        .where(F.col("p.key").isNotNull())
        .select("p.dimension", "p.key", "t")
    )


def trailing_counts(
    events: DataFrame, window_ms: int = WINDOW_MS, step_ms: int = STEP_MS, dimensions=DIMENSIONS
) -> DataFrame:
    """``(dimension, window_end, key, views)`` for every anchor and key."""
    t = F.col("t")
    first = floor_div(t + (step_ms - 1), step_ms)  # ceil(t / step)
    last = floor_div(t + window_ms, step_ms)
    spans = (
        dimension_views(events, dimensions)
        .groupBy("dimension", "key", first.alias("first"), last.alias("last"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        spans.select("dimension", "key", "c", F.explode(F.sequence("first", "last")).alias("anchor"))
        .groupBy("dimension", "anchor", "key")
        .agg(F.sum("c").alias("views"))
        .select("dimension", (F.col("anchor") * step_ms).alias("window_end"), "key", "views")
    )


def rank_leaderboard(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k keys per ``(dimension, window_end)`` by views, then key."""
    w = Window.partitionBy("dimension", "window_end").orderBy(F.col("views").desc(), F.col("key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "dimension",
            "window_end",
            F.col("rank").cast("int").alias("rank"),
            F.col("key").alias("label"),
            F.col("views").cast("long").alias("views"),
        )
    )


def trailing_top_views(
    events: DataFrame, window_ms: int = WINDOW_MS, step_ms: int = STEP_MS, k: int = TOP_K
) -> DataFrame:
    """``(dimension, window_end, rank, label, views)``: the full leaderboard."""
    return rank_leaderboard(trailing_counts(events, window_ms, step_ms), k)


def approx_trailing_top_views(
    events: DataFrame, window_ms: int = WINDOW_MS, step_ms: int = STEP_MS, k: int = TOP_K
) -> DataFrame:
    """Trailing leaderboard for readers that accept approximate counts; the counts are exact.

    Every key is ranked, so no key is lost to an approximation.
    """
    return trailing_top_views(events, window_ms, step_ms, k)


# Reference SQL (DuckDB): anchors listed first, then counted by a range join.
TRAILING_TOP_VIEWS_SQL = """
WITH v AS (
  SELECT 'category_code' AS dimension, category_code AS key, epoch_us(event_time) // 1000 AS t
  FROM event_log WHERE event_type = 'view' AND category_code IS NOT NULL
  UNION ALL
  SELECT 'brand', brand, epoch_us(event_time) // 1000
  FROM event_log WHERE event_type = 'view' AND brand IS NOT NULL),
anchors AS (
  SELECT DISTINCT dimension, e FROM (
    SELECT dimension, unnest(range(((t + 299999) // 300000) * 300000, t + 3600001, 300000)) AS e FROM v)),
counts AS (
  SELECT a.dimension, a.e AS window_end, v.key, count(*) AS views
  FROM anchors a JOIN v ON v.dimension = a.dimension AND v.t BETWEEN a.e - 3600000 AND a.e
  GROUP BY ALL)
SELECT dimension, window_end, rank::INTEGER AS rank, key AS label, views FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension, window_end ORDER BY views DESC, key) AS rank
  FROM counts) WHERE rank <= 10
"""
