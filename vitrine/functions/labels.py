"""Chart labels, series titles and topic names of the five dashboard charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic names; each chart's "type" field equals its topic.
CATEGORY_VIEWS = "category_views"
BRAND_VIEWS = "brand_views"
HOURLY_USERS = "hourly_users"
PURCHASE_FREQUENCY = "purchase_frequency"
DECILE = "decile"
CHART_TOPICS = (CATEGORY_VIEWS, BRAND_VIEWS, HOURLY_USERS, PURCHASE_FREQUENCY, DECILE)
VIEWS_TOPICS = (CATEGORY_VIEWS, BRAND_VIEWS)

# Series titles shown on each chart, by topic.
SERIES_TITLES = {
    CATEGORY_VIEWS: "Category View Per Hour",
    BRAND_VIEWS: "Brand View Per Hour",
    HOURLY_USERS: "Hourly Active Users",
    PURCHASE_FREQUENCY: "User Purchase Frequency",
    DECILE: "Customer Count Per Decile",
}

# Dimension column of each views chart.
VIEWS_DIMENSIONS = {CATEGORY_VIEWS: "category_code", BRAND_VIEWS: "brand"}

# Key of the single-record charts.
SINGLE_CHART_KEY = "all"

# Purchase-count buckets: (position, lowest count, highest count or None, label).
# The last label reads "10 or more" although the bucket starts at 11.
FREQUENCY_BUCKETS = (
    (0, 1, 1, "1회"),
    (1, 2, 5, "2-5회"),
    (2, 6, 10, "6-10회"),
    (3, 11, None, "10회 이상"),
)

DECILES = 10


def frequency_position(n: Column) -> Column:
    """Bucket position of a purchase count n >= 1."""
    expr = None
    for position, lo, hi, _ in FREQUENCY_BUCKETS:
        cond = n >= lo if hi is None else (n >= lo) & (n <= hi)
        expr = F.when(cond, F.lit(position)) if expr is None else expr.when(cond, F.lit(position))
    return expr


def frequency_label(position: Column) -> Column:
    expr = None
    for pos, _, _, label in FREQUENCY_BUCKETS:
        cond = position == pos
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def decile_label(decile: Column) -> Column:
    """'P0-10', 'P10-20', ..., 'P90-100'."""
    return F.format_string("P%d-%d", decile * 10, decile * 10 + 10)


def hour_labels() -> list[str]:
    return [f"{h:02d}" for h in range(24)]
