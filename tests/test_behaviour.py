"""Visits, returns, funnel, related keys and repeated events on small made-up logs."""

import math

import pytest
from events import at, events
from helpers import assert_same, spark_rows
from pyspark.sql import functions as F

from vitrine.operators import interest, repeats, visits
from vitrine.plans import jobs
from vitrine.plans.publish import write_deduplicated_archive


def _log(spark, rows):
    """Events from (time, type, user, brand), without category."""
    return events(spark, [(t, kind, None, brand, user, 1.0) for t, kind, user, brand in rows])


def test_exactly_the_gap_apart_is_one_visit(spark):
    log = _log(spark, [
        ("10:30:00", "purchase", "a", None),
        ("10:00:00", "view", "a", None),
        ("2024-01-01T11:00:00.000001", None, "a", None),
        ("10:00:00", "view", "", None),
        ("10:00:00", "view", None, None),
    ])
    got = {(r.user_id, r.events, r.purchases) for r in visits.user_sessions(log).collect()}
    assert got == {("a", 2, 1), ("a", 1, 0), ("", 1, 0)}


def test_visits_run_over_midnight_and_before_1970(spark):
    log = _log(spark, [(f"1969-12-31T{h}:{m}:00", "view", "a", None) for h in ("22", "23") for m in ("00", "20", "40")]
               + [("1970-01-01T00:05:00", "view", "a", None)])
    (row,) = visits.user_sessions(log).select(F.unix_micros("session_start"), F.unix_micros("session_end"), "events").collect()
    assert tuple(row) == (-7_200_000_000, 300_000_000, 7)


def test_returns_are_counted_once_per_user_and_day(spark):
    log = _log(spark, [
        ("2024-01-03T00:00:00", "view", "a", None),
        ("2024-01-01T23:59:59", "view", "a", None),
        ("2024-01-03T12:00:00", "cart", "a", None),
        ("2024-01-01T00:00:00", "view", "b", None),
    ])
    got = {(str(r.cohort_day), r.days_since, r.users, r.cohort_users) for r in visits.user_retention(log).collect()}
    assert got == {("2024-01-01", 0, 2, 2), ("2024-01-01", 2, 1, 2)}


@pytest.mark.parametrize("steps,expected", [
    (["10:00 view", "10:00 cart", "10:00 purchase"], (1, 1, 1)),
    (["10:00 cart", "10:01 view", "10:02 purchase"], (1, 0, 0)),
    (["10:00 cart", "10:01 view", "12:00 cart", "11:00 purchase"], (1, 1, 0)),
    (["10:50 view", "11:10 cart", "10:40 cart", "11:10 purchase"], (1, 1, 1)),
    (["10:00 view", "10:01 remove_from_cart", "10:02 purchase"], (1, 0, 0)),
    (["10:00 view", "09:00 purchase", "10:05 cart"], (1, 1, 0)),
])
def test_funnel_steps_count_in_order_only(spark, steps, expected):
    rows = [(s.split()[0] + ":00", s.split()[1], "a", "x") for s in steps]
    (row,) = interest.purchase_funnel(_log(spark, rows + rows[:1])).collect()
    assert (row.viewers, row.carters, row.buyers) == expected


def test_keys_without_viewers_have_no_funnel(spark):
    assert interest.purchase_funnel(_log(spark, [("10:00:00", "cart", "a", "x")])).collect() == []


def test_related_keys_do_not_depend_on_how_a_user_is_dealt(spark):
    rows = [("10:00:00", "view", f"u{u}", f"b{b:02d}") for u in range(1, 9) for b in range(0, 40, u)]
    log = _log(spark, rows + rows[:10])
    whole = spark_rows(interest.viewed_together(log))
    assert_same(spark_rows(interest.viewed_together(log, keys_per_part=3)), whole, "dealt")
    assert sum(whole.values()) == 400


def test_repeated_events_keep_their_first_row(spark):
    row = ("10:00:00", "view", None, "x", "a")
    log = events(spark, [(*row, -0.0), (*row, 0.0), (*row, math.nan), (*row, math.nan), ("10:00:00", "view", "", "x", "a", 0.0)])
    got = {r.log_offset: r for r in repeats.deduplicated_events(log).collect()}
    assert {k: r.copies for k, r in got.items()} == {0: 2, 2: 2, 4: 1}
    assert math.copysign(1, got[0].price) == -1
    assert got[0].category_code is None and got[4].category_code == ""


def test_the_clean_archive_is_a_data_folder(spark, scratch):
    log = _log(spark, [("10:00:00", "view", "a", "x")] * 3 + [("10:00:01", "view", "a", "x")])
    write_deduplicated_archive(log, scratch)
    again = jobs.deduplicated_events_job(spark, scratch)
    assert {(r.log_offset, r.copies) for r in again.collect()} == {(0, 1), (3, 1)}
    assert jobs.event_source_job(spark, scratch).where(F.col("event_time") == F.lit(at("10:00:00"))).count() == 1
