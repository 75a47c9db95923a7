"""Live counts without grace against a replay of the rows one by one."""

from collections import defaultdict

import pytest
from conftest import data_dir
from helpers import assert_same, spark_rows
from test_brute_force import random_views

from vitrine.operators import no_grace
from vitrine.operators.charts import dashboard
from vitrine.plans import jobs
from vitrine.plans.publish import publish_restated_charts, write_chart_topics


def replay(points, d):
    """Every live window with its count, after taking the rows of one dimension in order.

    A window is open while its end is not before stream time. A row is added to
    the open windows around it, and opens those that it defines or fills first.
    """
    seen, live, arrived = None, {}, defaultdict(list)
    for key, t, _ in sorted(points, key=lambda p: p[2]):
        if key is None:
            continue
        seen = t if seen is None else max(seen, t)
        if t + d < seen:
            continue
        arrived[key].append(t)
        for start in list(live):
            if start[0] == key and start[1] <= t <= start[1] + d and start[1] + d >= seen:
                live[start] += 1
        starts = {t - d} if t == seen else set()
        starts |= {p + 1 for p in arrived[key] if any(p + 1 <= q <= p + 1 + d for q in arrived[key])}
        for start in starts:
            if start + d >= seen and (key, start) not in live:
                live[key, start] = sum(start <= q <= start + d for q in arrived[key])
    return live


@pytest.mark.parametrize("seed,d", [(11, 7), (12, 20), (13, 0), (14, 45)])
def test_live_counts_match_a_replay(spark, seed, d):
    ev, cats, brands = random_views(spark, seed, n=250, span=90)
    # Mostly in order of time, with some rows far behind.
    shifted = ev.selectExpr("* except (log_offset)", "log_offset + 3 * unix_millis(event_time) as log_offset")
    offsets = {r.log_offset: r.new for r in ev.selectExpr("log_offset", "log_offset + 3 * unix_millis(event_time) as new").collect()}
    shifted = shifted.withColumn("log_offset", shifted.log_offset * 1000 + shifted.price.cast("long"))
    order = {old: new * 1000 + 1 for old, new in offsets.items()}
    got = no_grace.no_grace_window_counts(shifted, window_ms=d, bucket_ms=50, chunk=30_000).collect()
    found = {(r.dimension, r.key, r.window_start): (r.views, r.live_views) for r in got}
    assert len(found) == len(got) and all(0 <= live <= views for views, live in found.values())
    for dimension, points in (("category_code", cats), ("brand", brands)):
        live = replay([(key, t, (order[o], o)) for key, t, o in points], d)
        assert {k: v for k, v in live.items() if v} == {
            (key, start): n for (dim, key, start), (_, n) in found.items() if dim == dimension and n
        }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_full_counts_are_the_window_counts(spark, folder):
    path = data_dir(folder)
    counts = jobs.no_grace_window_counts_job(spark, path)
    columns = ["key", "window_start", "window_end", "views"]
    for dimension, job in [("category_code", jobs.category_window_counts_job), ("brand", jobs.brand_window_counts_job)]:
        full = counts.where(counts.dimension == dimension).select(columns)
        assert_same(spark_rows(full), spark_rows(job(spark, path)), dimension)


def in_time_order(events):
    return events.selectExpr(
        "* except (log_offset)", "row_number() over (order by event_time, log_offset) as log_offset"
    ).select(events.columns)


def test_rows_in_time_order_lose_nothing(spark):
    events = in_time_order(jobs.event_source_job(spark, data_dir("sf0.001")))
    counts = no_grace.no_grace_window_counts(events)
    assert counts.where("views <> live_views").count() == 0 and counts.count() > 0
    assert no_grace.restate_late_charts(events).count() == 0


def test_restated_charts_complete_the_live_ones(spark, scratch):
    events = jobs.event_source_job(spark, data_dir("sf0.001"))
    full = spark_rows(dashboard(events).where("topic like '%_views'"), ["record_value"])
    restated = no_grace.restate_late_charts(events)
    # The live charts, from the live counts alone.
    counts = no_grace.no_grace_window_counts(events).where("live_views > 0")
    live = counts.selectExpr(
        "if(dimension = 'brand', 'brand_views', 'category_views') as topic", "window_start", "key as label", "live_views as views",
        "row_number() over (partition by dimension, window_start order by live_views desc, key) as rank",
    ).where("rank <= 10")
    live = no_grace.views_chart_records(live).cache()
    wrong = restated.count()
    assert 0 < wrong < sum(full.values())
    write_chart_topics(live, scratch)
    publish_restated_charts(restated, scratch)
    after = spark.read.parquet(scratch).select("topic", "record_key", "record_value")
    assert_same(spark_rows(after, ["record_value"]), full, "topics")
    # Each restated chart was missing or different.
    untouched = spark_rows(live, ["record_value"]) & full
    assert sum(untouched.values()) == sum(full.values()) - wrong
