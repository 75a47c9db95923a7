"""Every query with reference SQL returns exactly what the SQL states."""

import pytest
from conftest import data_dir
from helpers import assert_same, duck, duck_rows, spark_rows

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
from vitrine.plans import jobs

CASES = [
    ("event_source", jobs.event_source_job, filters.EVENT_SOURCE_SQL),
    ("event_time_millis", jobs.event_time_millis_job, filters.EVENT_TIME_MILLIS_SQL),
    ("view_events", jobs.view_events_job, filters.VIEW_EVENTS_BY_BRAND_SQL),
    ("active_events", jobs.active_events_job, filters.ACTIVE_EVENTS_SQL),
    ("purchase_events", jobs.purchase_events_job, filters.PURCHASE_EVENTS_SQL),
    ("paid_purchase_events", jobs.paid_purchase_events_job, filters.PAID_PURCHASE_EVENTS_SQL),
    ("event_hour_label", jobs.event_hour_label_job, users.EVENT_HOUR_LABEL_SQL),
    ("hourly_distinct_users", jobs.hourly_distinct_users_job, users.HOURLY_DISTINCT_USERS_SQL),
    ("hourly_users", jobs.hourly_users_job, users.HOURLY_USERS_SQL),
    ("user_purchase_counts", jobs.user_purchase_counts_job, purchases.USER_PURCHASE_COUNTS_SQL),
    ("user_frequency_bucket", jobs.user_frequency_bucket_job, purchases.USER_FREQUENCY_BUCKET_SQL),
    ("users_per_frequency_bucket", jobs.users_per_frequency_bucket_job, purchases.USERS_PER_FREQUENCY_BUCKET_SQL),
    ("purchases_per_frequency_bucket", jobs.purchases_per_frequency_bucket_job, purchases.PURCHASES_PER_FREQUENCY_BUCKET_SQL),
    ("purchase_frequency", jobs.purchase_frequency_job, purchases.PURCHASE_FREQUENCY_SQL),
    ("user_total_spend", jobs.user_total_spend_job, spend.USER_TOTAL_SPEND_SQL),
    ("user_spend_rank", jobs.user_spend_rank_job, spend.USER_SPEND_RANK_SQL),
    ("user_spend_decile", jobs.user_spend_decile_job, spend.USER_SPEND_DECILE_SQL),
    ("customers_per_decile", jobs.customers_per_decile_job, spend.CUSTOMERS_PER_DECILE_SQL),
    ("decile", jobs.decile_job, spend.DECILE_SQL),
    ("category_window_counts", jobs.category_window_counts_job, windows.CATEGORY_WINDOW_COUNTS_SQL),
    ("brand_window_counts", jobs.brand_window_counts_job, windows.BRAND_WINDOW_COUNTS_SQL),
    ("window_count_map", jobs.window_count_map_job, windows.WINDOW_COUNT_MAP_SQL),
    ("top_k_per_window", jobs.top_k_per_window_job, windows.TOP_3_CATEGORIES_SQL),
    ("top_views", jobs.top_views_job, windows.TOP_5_BRANDS_DAILY_SQL),
    ("category_views", jobs.category_views_job, windows.CATEGORY_VIEWS_SQL),
    ("brand_views", jobs.brand_views_job, windows.BRAND_VIEWS_SQL),
    ("trailing_top_views", jobs.trailing_top_views_job, trailing.TRAILING_TOP_VIEWS_SQL),
    ("late_event_status", jobs.late_event_status_job, lateness.LATE_EVENT_STATUS_SQL),
    ("expired_views", jobs.expired_views_job, lateness.EXPIRED_VIEWS_SQL),
    ("no_grace_window_counts", jobs.no_grace_window_counts_job, no_grace.NO_GRACE_WINDOW_COUNTS_SQL),
    ("deduplicated_events", jobs.deduplicated_events_job, repeats.DEDUPLICATED_EVENTS_SQL),
    ("user_sessions", jobs.user_sessions_job, visits.USER_SESSIONS_SQL),
    ("user_retention", jobs.user_retention_job, visits.USER_RETENTION_SQL),
    ("purchase_funnel", jobs.purchase_funnel_job, interest.PURCHASE_FUNNEL_SQL),
    ("viewed_together", jobs.viewed_together_job, interest.VIEWED_TOGETHER_SQL),
    ("chart_quarantine", jobs.chart_quarantine_job, charts.CHART_QUARANTINE_SQL),
    ("normalize_event_time", jobs.normalize_event_time_job, ingest.NORMALIZE_EVENT_TIME_SQL),
    ("ingest_json_events", jobs.ingest_json_events_job, ingest.INGEST_JSON_EVENTS_SQL),
    ("rejected_messages", jobs.rejected_messages_job, ingest.REJECTED_MESSAGES_SQL),
    ("chart_compaction", jobs.chart_compaction_job, charts.CHART_COMPACTION_SQL),
    ("chart_record_validation", jobs.chart_record_validation_job, charts.CHART_RECORD_VALIDATION_SQL),
    ("chart_series_rows", jobs.chart_series_rows_job, charts.CHART_SERIES_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    path = data_dir(folder)
    df = job(spark, path)
    got = spark_rows(df)
    want = duck_rows(duck(path), sql, df.columns)
    assert_same(got, want, f"{name}@{folder}")
