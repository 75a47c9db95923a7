"""Record-defined sliding windows: per-key view counts, one-hour by default.

A view at epoch millisecond ``t`` defines the window ``[t - D, t]``, and
also ``[t + 1, t + 1 + D]`` when that interval holds a view of the same key.
Both ends are included; equal windows of one key are one window.

Plan: count views per ``(key, t)`` and sort them by time. Running sums up to the
ends of both windows of a view, less the views before them, are their counts.
Spark extends such sums row by row, so the work is linear in the points. A key's
points are cut into time buckets of width ``B``, with copies of the neighbours
that a bucket's windows can reach; so a key with a third of all views is split
over its buckets, and the copies add about ``2 D / B`` of the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.time import MILLIS_PER_HOUR, epoch_millis, floor_div
from vitrine.operators.filters import VIEW, require_string_column, view_events

WINDOW_MS = MILLIS_PER_HOUR
BUCKET_MS = 4 * MILLIS_PER_HOUR
TOP_K = 10


def view_points(views: DataFrame, key_col: str) -> DataFrame:
    """``(key, t, c)``: views per key and epoch millisecond."""
    return (
        views.select(F.col(key_col).alias("key"), epoch_millis("event_time").alias("t"))
        .groupBy("key", "t")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def window_counts_from_points(
    points: DataFrame, window_ms: int = WINDOW_MS, bucket_ms: int = BUCKET_MS, groups=("key",)
) -> DataFrame:
    """``(*groups, window_start, window_end, views)`` from ``(*groups, t, c)`` points.

    ``groups`` identify a series of points: ``("key",)`` for one dimension,
    ``("dimension", "key")`` to count several dimensions in one pass.
    """
    if window_ms < 0 or bucket_ms < 1:
        raise ValueError("window size must be >= 0 ms and bucket width >= 1 ms")
    groups = list(groups)
    t, bucket = F.col("t"), F.col("bucket")
    near = F.sequence(floor_div(t - window_ms - 1, bucket_ms), floor_div(t + window_ms, bucket_ms))
    in_order = Window.partitionBy(*groups, "bucket").orderBy("t")

    def until(shift: int) -> Column:
        return F.coalesce(F.sum("c").over(in_order.rangeBetween(Window.unboundedPreceding, shift)), F.lit(0))

    sums = points.select(*groups, "t", "c", F.explode(near).alias("bucket")).select(
        *groups,
        "t",
        "bucket",
        until(-window_ms - 1).alias("before"),
        until(0).alias("so_far"),
        until(window_ms).alias("almost"),
        until(window_ms + 1).alias("after"),
    )
    # A view at the very end of the right window has that window as its left one.
    right = F.when(F.col("almost") == F.col("after"), F.col("after") - F.col("so_far")).otherwise(0)
    ends = F.array(
        F.struct((t - window_ms).alias("window_start"), t.alias("window_end"), (F.col("so_far") - F.col("before")).alias("views")),
        F.struct((t + 1).alias("window_start"), (t + 1 + window_ms).alias("window_end"), right.alias("views")),
    )
    counted = sums.where(bucket == floor_div(t, bucket_ms)).select(*groups, F.inline(ends))
    return counted.where(F.col("views") > 0)


def later_buckets(first: Column, last: Column) -> Column:
    """The buckets after ``first`` up to ``last``."""
    return F.filter(F.sequence(first, last), lambda x: x > first)


def dimension_points(events: DataFrame, dims) -> DataFrame:
    """``(dimension, key, t, c)``: views per dimension value and millisecond, one scan."""
    for dim in dims:
        require_string_column(events, dim)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dims])
    return (
        events.where(F.col("event_type") == VIEW)
        .select(epoch_millis("event_time").alias("t"), F.explode(pairs).alias("p"))
        .where(F.col("p.key").isNotNull())
        .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.key").alias("key"), "t")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def sliding_window_counts(
    events: DataFrame, dim: str, window_ms: int = WINDOW_MS, bucket_ms: int = BUCKET_MS
) -> DataFrame:
    """View counts of every record-defined window of every ``dim`` value."""
    return window_counts_from_points(view_points(view_events(events, dim), dim), window_ms, bucket_ms)


def category_window_counts(events: DataFrame) -> DataFrame:
    return sliding_window_counts(events, "category_code")


def brand_window_counts(events: DataFrame) -> DataFrame:
    return sliding_window_counts(events, "brand")


def window_count_map(counts: DataFrame) -> DataFrame:
    """``(window_start, counts)``: key -> views of every window starting there.

    Only keys owning a window that starts at exactly that millisecond are
    in a map, so a map never holds more entries than there are keys.
    """
    return counts.groupBy("window_start").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "views"))).alias("counts")
    )


def top_k_per_window(counts: DataFrame, k: int = TOP_K, groups=()) -> DataFrame:
    """``(*groups, window_start, rank, label, views)``: the k largest counts per start.

    Ordered by views descending, then key ascending by code points; nothing
    is padded. ``row_number() <= k`` lets Spark keep only k rows per start
    in each task before the shuffle.
    """
    groups = list(groups)
    w = Window.partitionBy(*groups, "window_start").orderBy(F.col("views").desc(), F.col("key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            *groups, "window_start", F.col("rank").cast("int").alias("rank"), F.col("key").alias("label"), "views"
        )
    )


def top_views(
    events: DataFrame,
    dim: str,
    window_ms: int = WINDOW_MS,
    k: int = TOP_K,
    bucket_ms: int | None = None,
) -> DataFrame:
    """The general views chart rows for any dimension, window size and k.

    The time bucket defaults to one window length (at least four hours), so
    that long windows still spread a busy key over many tasks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    bucket = bucket_ms or max(BUCKET_MS, window_ms)
    return top_k_per_window(sliding_window_counts(events, dim, window_ms, bucket), k)


def views_by_dimension(events: DataFrame, dims, window_ms: int = WINDOW_MS, k: int = TOP_K) -> DataFrame:
    """``(dimension, window_start, rank, label, views)`` for several dimensions in one pass.

    One scan and one chain of shuffles serve every dimension; each
    dimension's rows equal ``top_views`` for it.
    """
    bucket = max(BUCKET_MS, window_ms)
    counts = window_counts_from_points(dimension_points(events, dims), window_ms, bucket, groups=("dimension", "key"))
    return top_k_per_window(counts, k, groups=("dimension",))


def category_views(events: DataFrame) -> DataFrame:
    """The ten most viewed categories per one-hour window start."""
    return top_views(events, "category_code")


def brand_views(events: DataFrame) -> DataFrame:
    """The ten most viewed brands per one-hour window start."""
    return top_views(events, "brand")


# Reference SQL (DuckDB): windows enumerated from the points, counted by a range join.
def window_counts_sql(dim: str, window_ms: int = WINDOW_MS) -> str:
    return f"""
WITH v AS (SELECT {dim} AS key, epoch_us(event_time) // 1000 AS t
           FROM event_log WHERE event_type = 'view' AND {dim} IS NOT NULL),
     pts AS (SELECT DISTINCT key, t FROM v),
     starts AS (
       SELECT key, t - {window_ms} AS ws FROM pts
       UNION
       SELECT p.key, p.t + 1 AS ws FROM pts p
       WHERE EXISTS (SELECT 1 FROM pts q WHERE q.key = p.key AND q.t > p.t AND q.t <= p.t + 1 + {window_ms}))
SELECT s.key, s.ws AS window_start, s.ws + {window_ms} AS window_end, count(*) AS views
FROM starts s JOIN v ON v.key = s.key AND v.t BETWEEN s.ws AND s.ws + {window_ms}
GROUP BY ALL
"""


def top_k_sql(counts_sql: str, k: int) -> str:
    return f"""
SELECT window_start, rank::INTEGER AS rank, key AS label, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, key) AS rank
  FROM ({counts_sql})) WHERE rank <= {k}
"""


CATEGORY_WINDOW_COUNTS_SQL = window_counts_sql("category_code")
BRAND_WINDOW_COUNTS_SQL = window_counts_sql("brand")
WINDOW_COUNT_MAP_SQL = f"""
SELECT window_start, map(list(key ORDER BY key), list(views ORDER BY key)) AS counts
FROM ({BRAND_WINDOW_COUNTS_SQL}) GROUP BY window_start
"""
TOP_3_CATEGORIES_SQL = top_k_sql(CATEGORY_WINDOW_COUNTS_SQL, 3)
TOP_5_BRANDS_DAILY_SQL = top_k_sql(window_counts_sql("brand", 86_400_000), 5)
CATEGORY_VIEWS_SQL = top_k_sql(CATEGORY_WINDOW_COUNTS_SQL, TOP_K)
BRAND_VIEWS_SQL = top_k_sql(BRAND_WINDOW_COUNTS_SQL, TOP_K)
