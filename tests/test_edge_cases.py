"""Edge cases on small made-up tables: nulls, stray spellings, ties, zero and NaN prices."""

import math

from events import events, ms
from pyspark.sql import functions as F

from vitrine.operators import charts, ingest, purchases, spend, trailing, users, windows


def test_sliding_windows_include_both_ends_and_right_windows(spark):
    ev = events(
        spark,
        [
            ("10:00", "view", None, "A", "u", 1),
            ("10:30", "view", None, "A", "u", 1),
            ("11:00", "view", None, "A", "u", 1),
            ("11:00", "view", None, "A", "u", 1),
            ("13:00", "view", None, "A", "u", 1),
            ("10:45", "view", None, "C", "u", 1),
            ("11:00", "view", None, "B", "u", 1),
            ("11:00", "view", None, None, "u", 1),
            ("11:00", "VIEW", None, "A", "u", 1),
        ],
    )
    got = {(r.key, r.window_start, r.window_end, r.views) for r in windows.brand_window_counts(ev).collect()}
    want = {
        ("A", ms("09:00"), ms("10:00"), 1),
        ("A", ms("09:30"), ms("10:30"), 2),
        ("C", ms("09:45"), ms("10:45"), 1),
        ("A", ms("10:00"), ms("11:00"), 4),
        ("B", ms("10:00"), ms("11:00"), 1),
        ("A", ms("10:00") + 1, ms("11:00") + 1, 3),
        ("A", ms("10:30") + 1, ms("11:30") + 1, 2),
        ("A", ms("12:00"), ms("13:00"), 1),
    }
    assert got == want
    chart = [
        (r.rank, r.label, r.views)
        for r in windows.brand_views(ev).where(F.col("window_start") == ms("10:00")).orderBy("rank").collect()
    ]
    assert chart == [(1, "A", 4), (2, "B", 1)]
    board = trailing.trailing_top_views(ev).where(
        (F.col("dimension") == "brand") & (F.col("window_end") == ms("11:00"))
    )
    assert [(r.label, r.views) for r in board.orderBy("rank").collect()] == [("A", 4), ("B", 1), ("C", 1)]


def test_top_ten_breaks_ties_by_label_at_the_cut(spark):
    counts = [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6]
    rows = []
    for i, c in enumerate(counts, start=1):
        rows += [("10:00", "view", None, f"k{i:02d}", "u", 1)] * c
    top = windows.brand_views(events(spark, rows)).orderBy("rank").collect()
    assert [r.label for r in top] == ["k11", "k09", "k10", "k07", "k08", "k05", "k06", "k03", "k04", "k01"]
    assert [r.rank for r in top] == list(range(1, 11))


def test_hourly_users_fold_dates_and_ignore_the_session_zone(spark):
    ev = events(
        spark,
        [
            ("09:10", "view", None, None, "u1", 1),
            ("2024-01-02T09:50:00", "purchase", None, None, "u1", 1),
            ("09:59:59", None, None, None, "u2", 1),
            ("10:00", "cart", None, None, "u2", 1),
            ("11:00", "view", None, None, None, 1),
            ("2024-01-02T08:30:00+09:00", "view", None, None, "u3", 1),
        ],
    )
    got = {r.hour: r.users for r in users.hourly_users(ev).collect()}
    assert len(got) == 24
    assert {h: n for h, n in got.items() if n} == {"09": 2, "10": 1, "23": 1}
    approx = {r.hour: r.users for r in users.approx_hourly_users(ev).collect()}
    assert approx == got


def test_frequency_buckets_count_users_once_and_purchases_by_ordinal(spark):
    rows = [("10:00", "purchase", None, None, "one", 0)]
    for user, n in [("two", 2), ("five", 5), ("six", 6), ("ten", 10), ("eleven", 11)]:
        rows += [("10:00", "purchase", None, None, user, 3)] * n
    rows += [("10:00", "purchase", None, None, None, 3), ("10:00", "PURCHASE", None, None, "x", 3)]
    ev = events(spark, rows)
    per_bucket = {r.position: r.users for r in purchases.purchase_frequency(ev).collect()}
    assert per_bucket == {0: 1, 1: 2, 2: 2, 3: 1}
    literal = {r.position: r.purchases for r in purchases.purchases_per_frequency_bucket(ev).collect()}
    assert literal == {0: 6, 1: 17, 2: 11, 3: 1}
    labels = [r.label for r in purchases.purchase_frequency(ev).orderBy("position").collect()]
    assert labels == ["1회", "2-5회", "6-10회", "10회 이상"]


def _decile_events(spark, n):
    rows = []
    for i in range(n):
        # equal spend for neighbours, so ties must fall back to the user id
        rows.append(("10:00", "purchase", None, None, f"u{i:03d}", 10 + i // 2))
    rows += [
        ("10:00", "purchase", None, None, "free", 0),
        ("10:00", "purchase", None, None, "refund", -5),
        ("10:00", "purchase", None, None, "nan", math.nan),
    ]
    return events(spark, rows)


EXPECTED_DECILES = {
    1: [1, 0, 0, 0, 0, 0, 0, 0, 0, 0],
    3: [1, 0, 0, 1, 0, 0, 1, 0, 0, 0],
    15: [2, 1, 2, 1, 2, 1, 2, 1, 2, 1],
    23: [3, 2, 2, 3, 2, 2, 3, 2, 2, 2],
}


def test_deciles_are_positional_not_tiles(spark):
    for n, want in EXPECTED_DECILES.items():
        ev = _decile_events(spark, n)
        assert [r.customers for r in spend.decile(ev).orderBy("decile").collect()] == want
        assert [r.customers for r in spend.customers_per_decile(ev).orderBy("decile").collect()] == want
        members = spend.user_spend_decile(ev).groupBy("decile").count().collect()
        assert {r.decile: r["count"] for r in members} == {d: c for d, c in enumerate(want) if c}
    ranked = spend.user_spend_rank(_decile_events(spark, 4)).orderBy("spend_rank").collect()
    assert [r.user_id for r in ranked] == ["u002", "u003", "u000", "u001"]


def test_no_customer_gives_no_decile_chart(spark):
    ev = _decile_events(spark, 0)
    assert spend.decile(ev).count() == 0
    assert [r.customers for r in spend.customers_per_decile(ev).collect()] == [0] * 10
    assert [r.type for r in charts.chart_payload(ev).collect()] == ["hourly_users", "purchase_frequency"]


def test_spend_is_exact_decimal(spark):
    ev = events(spark, [("10:00", "purchase", None, None, "a", 0.1)] * 3 + [("10:00", "purchase", None, None, "a", 0.2)])
    (row,) = spend.user_total_spend(ev).collect()
    assert str(row.spend) == "0.50"


def _messages(spark, values):
    # made-up raw messages for the decode rules
    rows = [(i, 0, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_offset long, log_partition int, append_time timestamp, msg_key string, msg_value string")


def test_ingest_accepts_both_time_forms_and_quarantines_the_rest(spark):
    good = [
        '{"event_time": "2019-10-01 00:00:00 UTC", "price": 1}',
        '{"event_time": "2019-10-01T00:00:00Z", "price": "1.5", "user_id": 12, "extra": {"x": [1]}}',
        '{"event_time": "2019-10-01T09:00:00+09:00"}',
        '{"event_time": "2019-10-01 00:00:00.123456789 UTC", "price": null, "user_id": " 7"}',
    ]
    bad_time = [
        '{"event_time": "2019-10-01 00:00:00", "price": 1}',
        '{"event_time": "2019-10-01", "price": 1}',
        '{"event_time": "2019-10-01 00:00 UTC"}',
        '{"event_time": "2019-13-01 00:00:00 UTC"}',
        '{"event_time": "2019-10-01 00:00:00 utc"}',
        '{"event_time": 1569888000000}',
        '{"price": 1}',
    ]
    bad_price = ['{"event_time": "2019-10-01T00:00:00Z", "price": "abc"}', '{"event_time": "2019-10-01T00:00:00Z", "price": "12,50"}']
    malformed = ["{bad", "null", "", "[]", "plain text", '{"event_time": "2019-10-01T00:00:00Z"} trailing', None]
    msgs = _messages(spark, good + bad_time + bad_price + malformed)
    ok = ingest.ingest_json_events(msgs).orderBy("log_offset").collect()
    assert [r.log_offset for r in ok] == [0, 1, 2, 3]
    micros = [r[0] for r in ingest.ingest_json_events(msgs).orderBy("log_offset").select(F.unix_micros("event_time")).collect()]
    base = 1569888000000000
    assert micros == [base, base, base, base + 123456]
    assert [r.price for r in ok] == [1.0, 1.5, 0.0, 0.0]
    assert [r.user_id for r in ok] == [None, "12", None, " 7"]
    reasons = {r.log_offset: r.reason for r in ingest.rejected_messages(msgs).collect()}
    n_good, n_time, n_price = len(good), len(bad_time), len(bad_price)
    assert all(reasons[i] == "bad_time" for i in range(n_good, n_good + n_time))
    assert all(reasons[i] == "bad_price" for i in range(n_good + n_time, n_good + n_time + n_price))
    assert all(reasons[i] == "malformed" for i in range(n_good + n_time + n_price, msgs.count()))
    assert len(reasons) + len(ok) == msgs.count()


def test_views_parameters_are_checked(spark):
    import pytest

    ev = events(spark, [("10:00", "view", None, "A", "u", 1)])
    with pytest.raises(ValueError):
        windows.top_views(ev, "price")
    with pytest.raises(ValueError):
        windows.top_views(ev, "brand", k=0)
    with pytest.raises(ValueError):
        windows.top_views(ev, "missing_column")


def test_sketch_deciles_with_no_customer_and_with_one(spark):
    assert spend.approx_user_spend_decile(_decile_events(spark, 0)).count() == 0
    rows = spend.approx_user_spend_decile(_decile_events(spark, 1)).collect()
    assert [(r.user_id, r.decile) for r in rows] == [("u000", 0)]


def test_one_pass_views_equal_one_pass_per_dimension(spark):
    from conftest import data_dir
    from helpers import assert_same, spark_rows

    from vitrine.plans import jobs

    ev = jobs._events(spark, data_dir("odd"))
    both = windows.views_by_dimension(ev, ["category_code", "brand"])
    for dim in ["category_code", "brand"]:
        one = both.where(F.col("dimension") == dim).drop("dimension")
        assert_same(spark_rows(one), spark_rows(windows.top_views(ev, dim)), dim)
    separate = (
        charts.views_chart_records(windows.category_views(ev), "category_views")
        .unionByName(charts.views_chart_records(windows.brand_views(ev), "brand_views"))
        .unionByName(charts.single_chart_records(charts.chart_payload(ev)))
    )
    assert_same(
        spark_rows(charts.dashboard(ev), json_cols=("record_value",)),
        spark_rows(separate, json_cols=("record_value",)),
        "dashboard",
    )


def test_chart_record_validation_rules(spark):
    # made-up chart records, one per rule
    key8 = (1769904000000).to_bytes(8, "big", signed=True)
    good = '{"type": "brand_views", "labels": ["a", "b"], "datasets": [{"label": "Brand View Per Hour", "data": [2, 1]}]}'
    cases = [
        ("brand_views", key8, good, "valid"),
        ("brand_views", key8, '{"datasets": [{"data": [2], "label": "x"}], "labels": ["\\u00e9"], "type": "brand_views", "extra": 1}', "valid"),
        ("hourly_users", b"all", '{"type": "hourly_users", "labels": [], "datasets": [{"label": "s", "data": []}]}', "valid"),
        ("brand_views", key8, None, "deleted"),
        ("brand_views", key8, good.replace('"type": "brand_views"', '"type": "category_views"'), "invalid"),
        ("brand_views", key8, good.replace('["a", "b"]', '["a", 2]'), "invalid"),
        ("brand_views", key8, good.replace("[2, 1]", "[2, 1.5]"), "invalid"),
        ("brand_views", key8, good.replace("[2, 1]", "[2]"), "invalid"),
        ("brand_views", key8, good.replace("[2, 1]", "[2, null]"), "invalid"),
        ("brand_views", key8, good.replace("}]}", '}, {"label": "t", "data": [1, 1]}]}'), "invalid"),
        ("brand_views", key8, good[:-5], "invalid"),
        ("brand_views", b"all", good, "invalid"),
        ("hourly_users", b"", good.replace("brand_views", "hourly_users"), "invalid"),
        ("hourly_users", b"\xff\xfe", good.replace("brand_views", "hourly_users"), "invalid"),
        ("hourly_users", "été".encode(), good.replace("brand_views", "hourly_users"), "valid"),
    ]
    rows = [(i, topic, key, value, None) for i, (topic, key, value, _) in enumerate(cases)]
    log = spark.createDataFrame(rows, "log_offset long, topic string, record_key binary, record_value string, publish_time timestamp")
    got = {r.log_offset: r.status for r in charts.chart_record_validation(log).collect()}
    assert got == {i: want for i, (_, _, _, want) in enumerate(cases)}
    flat = charts.chart_series_rows(log.where(F.col("log_offset") == 0)).orderBy("position").collect()
    assert [(r.position, r.label, r.value, r.series) for r in flat] == [(0, "a", 2, "Brand View Per Hour"), (1, "b", 1, "Brand View Per Hour")]
