"""Batch queries over a data folder holding the three clickstream tables.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame:
``data_dir`` holds ``event_log.parquet``, ``wire_messages.parquet`` and
``chart_changelog.parquet``. Writers that publish results to folders are
in ``vitrine.plans.publish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.time import epoch_millis
from vitrine.operators import (
    charts,
    filters,
    ingest,
    interest,
    lateness,
    no_grace,
    purchases,
    repeats,
    spend,
    trailing,
    users,
    visits,
    windows,
)
from vitrine.sources import event_source, read_chart_changelog, read_event_log, read_wire_messages


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_source(read_event_log(spark, data_dir))


# ---------------------------------------------------------------- archive reads and filters


def event_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event archive with its declared schema, every row unchanged."""
    return _events(spark, data_dir)


def event_time_millis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each archived event in whole epoch milliseconds."""
    return _events(spark, data_dir).select("log_offset", epoch_millis("event_time").alias("event_ms"))


def view_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """View events that carry a brand: the input of the brand views counts."""
    return filters.view_events(_events(spark, data_dir), "brand")


def active_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of any type that carry a user id: the input of the active-user counts."""
    return filters.active_events(_events(spark, data_dir))


def purchase_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with a user id at any price: the input of the frequency counts."""
    return filters.purchase_events(_events(spark, data_dir))


def paid_purchase_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with a positive price: the input of spend and deciles."""
    return filters.paid_purchase_events(_events(spark, data_dir))


def event_hour_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour of day of each event as '00'..'23'."""
    return users.event_hour_label(_events(spark, data_dir))


# ---------------------------------------------------------------- raw topic decode


def normalize_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time text of each raw JSON object message and the instant it names."""
    return ingest.normalize_event_time(read_wire_messages(spark, data_dir))


def ingest_json_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events decoded from every good raw message."""
    return ingest.ingest_json_events(read_wire_messages(spark, data_dir))


def rejected_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages that cannot become events, with the reason."""
    return ingest.rejected_messages(read_wire_messages(spark, data_dir))


# ---------------------------------------------------------------- hourly users


def hourly_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per UTC hour of day, hours with activity only."""
    return users.hourly_distinct_users(_events(spark, data_dir))


def hourly_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly active users chart rows: all 24 hours."""
    return users.hourly_users(_events(spark, data_dir))


def approx_hourly_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per UTC hour from a fixed-size sketch per hour."""
    return users.approx_hourly_users(_events(spark, data_dir))


# ---------------------------------------------------------------- purchases


def user_purchase_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime purchase rows per user."""
    return purchases.user_purchase_counts(_events(spark, data_dir))


def user_frequency_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's purchase count with its bucket position and label."""
    return purchases.user_frequency_bucket(_events(spark, data_dir))


def users_per_frequency_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per purchase-count bucket, non-empty buckets only."""
    return purchases.users_per_frequency_bucket(_events(spark, data_dir))


def purchases_per_frequency_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's k-th purchase counted in the bucket holding k, four buckets."""
    return purchases.purchases_per_frequency_bucket(_events(spark, data_dir))


def purchase_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase frequency chart rows: all four buckets."""
    return purchases.purchase_frequency(_events(spark, data_dir))


# ---------------------------------------------------------------- spend


def user_total_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lifetime spend per paying customer."""
    return spend.user_total_spend(_events(spark, data_dir))


def user_spend_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying customers ranked by spend, ties by user id."""
    return spend.user_spend_rank(_events(spark, data_dir))


def user_spend_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paying customer's spend decile by position; decile 0 spends most."""
    return spend.user_spend_decile(_events(spark, data_dir))


def approx_user_spend_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend deciles from a quantile sketch, sorting only the bands at decile edges."""
    return spend.approx_user_spend_decile(_events(spark, data_dir))


def customers_per_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying customers per decile, ten rows."""
    return spend.customers_per_decile(_events(spark, data_dir))


def decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decile chart rows: ten labelled bars, none without customers."""
    return spend.decile(_events(spark, data_dir))


# ---------------------------------------------------------------- views


def category_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category views in every record-defined one-hour window."""
    return windows.category_window_counts(_events(spark, data_dir))


def brand_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand views in every record-defined one-hour window."""
    return windows.brand_window_counts(_events(spark, data_dir))


def window_count_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact window start, the view count of every brand with a window there."""
    return windows.window_count_map(windows.brand_window_counts(_events(spark, data_dir)))


def top_k_per_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories per window start."""
    return windows.top_k_per_window(windows.category_window_counts(_events(spark, data_dir)), k=3)


def top_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands, one-day windows, top five."""
    return windows.top_views(_events(spark, data_dir), "brand", window_ms=86_400_000, k=5)


def category_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category views chart rows: top ten per one-hour window start."""
    return windows.category_views(_events(spark, data_dir))


def brand_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand views chart rows: top ten per one-hour window start."""
    return windows.brand_views(_events(spark, data_dir))


def trailing_top_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories and brands over the trailing hour at every five-minute step."""
    return trailing.trailing_top_views(_events(spark, data_dir))


def approx_trailing_top_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing leaderboard ranking only keys above a share of each window."""
    return trailing.approx_trailing_top_views(_events(spark, data_dir))


def late_event_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival class of each view row under the no-grace rule: on time, late or expired."""
    return lateness.late_event_status(_events(spark, data_dir))


def expired_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the arrival classes: the view rows a no-grace stream drops."""
    return lateness.expired_view_rows(read_event_log(spark, data_dir))


def no_grace_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and brand window: all its views, and those that a live count without grace holds."""
    return no_grace.no_grace_window_counts(_events(spark, data_dir))


def restate_late_charts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views charts that late events left wrong or missing live, built from the full archive."""
    return no_grace.restate_late_charts(_events(spark, data_dir))


# ---------------------------------------------------------------- users' behaviour


def deduplicated_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event archive without the repeats of events delivered more than once."""
    return repeats.deduplicated_events(_events(spark, data_dir))


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, half an hour without events apart."""
    return visits.user_sessions(_events(spark, data_dir))


def user_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return visits.user_retention(_events(spark, data_dir))


def purchase_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who view, put into the cart and buy, per category and brand."""
    return interest.purchase_funnel(_events(spark, data_dir))


def viewed_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category and brand, the ten others that share most of its viewers."""
    return interest.viewed_together(_events(spark, data_dir))


# ---------------------------------------------------------------- charts


def chart_payload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly users, purchase frequency and decile chart documents."""
    return charts.chart_payload(_events(spark, data_dir))


def keyed_chart_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand views charts as records keyed by the 8-byte window start."""
    return charts.keyed_chart_records(_events(spark, data_dir))


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five charts from the event archive as keyed records."""
    return charts.dashboard(_events(spark, data_dir))


def chart_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record of each chart key; deleted keys gone."""
    return charts.chart_compaction(read_chart_changelog(spark, data_dir))


def chart_record_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published chart record marked valid, invalid or deleted."""
    return charts.chart_record_validation(read_chart_changelog(spark, data_dir))


def chart_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart records a dashboard cannot draw, set aside with their offsets."""
    return charts.invalid_chart_records(read_chart_changelog(spark, data_dir))


def chart_series_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid charts flattened into label and value rows."""
    return charts.chart_series_rows(read_chart_changelog(spark, data_dir))
