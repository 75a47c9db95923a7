"""Operators against brute-force Python models on random dense input, and approximate forms against exact ones."""

import random
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from helpers import assert_same, spark_rows
from pyspark.sql import functions as F

from vitrine.operators import lateness, spend, trailing, windows
from vitrine.plans import jobs
from vitrine.sources.event_log import EVENT_COLUMNS, EVENT_LOG_SCHEMA


def random_views(spark, seed, n=400, span=60, keys="ABC"):
    """Made-up view rows at millisecond times 0..span, with repeats and a hot key."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "A" if rng.random() < 0.4 else rng.choice(keys)
        t = rng.randint(0, span)
        rows.append((i, 0, None, None, "view", key, key if rng.random() < 0.9 else None, "u", 1.0, t))
    df = spark.createDataFrame(rows, "log_offset long, log_partition int, ingest_time timestamp, event_time timestamp, event_type string, category_code string, brand string, user_id string, price double, t long")
    df = df.withColumn("event_time", F.timestamp_millis("t"))
    return df.select(*EVENT_COLUMNS), [(r[5], r[9], r[0]) for r in rows], [(r[6], r[9], r[0]) for r in rows]


def brute_windows(points, d):
    by_key = defaultdict(list)
    for key, t, _ in points:
        if key is not None:
            by_key[key].append(t)
    out = set()
    for key, ts in by_key.items():
        starts = {t - d for t in ts}
        starts |= {t + 1 for t in ts if any(t < u <= t + 1 + d for u in ts)}
        for s in starts:
            out.add((key, s, s + d, sum(1 for u in ts if s <= u <= s + d)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sliding_windows_match_brute_force(spark, seed):
    ev, cats, _ = random_views(spark, seed)
    d = 7
    got = windows.sliding_window_counts(ev, "category_code", window_ms=d, bucket_ms=10).collect()
    assert {(r.key, r.window_start, r.window_end, r.views) for r in got} == brute_windows(cats, d)
    assert len(got) == len(brute_windows(cats, d))


@pytest.mark.parametrize("seed", [4, 5])
def test_trailing_leaderboard_matches_brute_force(spark, seed):
    ev, cats, brands = random_views(spark, seed)
    d, step, k = 10, 3, 2
    got = trailing.trailing_top_views(ev, window_ms=d, step_ms=step, k=k).collect()
    want = set()
    for dim, pts in (("category_code", cats), ("brand", brands)):
        ts = [(key, t) for key, t, _ in pts if key is not None]
        anchors = {e for _, t in ts for e in range(0, 200, step) if e - d <= t <= e}
        for e in anchors:
            c = Counter(key for key, t in ts if e - d <= t <= e)
            ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
            want |= {(dim, e, r + 1, key, v) for r, (key, v) in enumerate(ranked)}
    assert {(r.dimension, r.window_end, r.rank, r.label, r.views) for r in got} == want


@pytest.mark.parametrize("seed", [6, 7])
def test_lateness_matches_a_running_maximum(spark, seed):
    ev, cats, brands = random_views(spark, seed, span=100)
    d = 20
    got = lateness.late_event_status(ev, window_ms=d, chunk=16).collect()
    want = set()
    for dim, pts in (("category_code", cats), ("brand", brands)):
        s = None
        for key, t, off in sorted(pts, key=lambda p: p[2]):
            if key is None:
                continue
            status = "on_time" if s is None or t >= s else ("late" if s <= t + d else "expired")
            want.add((dim, off, status))
            s = t if s is None else max(s, t)
    assert {(r.dimension, r.log_offset, r.status) for r in got} == want


def test_window_bucket_size_does_not_change_counts(spark):
    ev, _, _ = random_views(spark, 8, n=300, span=200)
    a = spark_rows(windows.sliding_window_counts(ev, "brand", window_ms=13, bucket_ms=14))
    b = spark_rows(windows.sliding_window_counts(ev, "brand", window_ms=13, bucket_ms=1000))
    assert_same(a, b, "bucket sizes")


def _spend_events(spark, spends):
    rows = [
        (i, 0, None, None, "purchase", None, None, user, float(amount))
        for i, (user, amount) in enumerate(spends)
    ]
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA).withColumn("event_time", F.timestamp_millis(F.lit(0))).select(*EVENT_COLUMNS)


@pytest.mark.parametrize("n", [0, 1, 7, 15, 23, 64])
def test_decile_sizes_sum_to_n_and_differ_by_at_most_one(spark, n):
    ev = _spend_events(spark, [(f"u{i}", 1 + i % 5) for i in range(n)])
    sizes = [r.customers for r in spend.customers_per_decile(ev).orderBy("decile").collect()]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1


def test_approx_deciles_with_a_huge_tie_across_decile_edges(spark):
    # 300 customers share one spend value, spanning several deciles
    spends = [(f"t{i:04d}", 5.0) for i in range(300)] + [(f"h{i:03d}", 100.0 + i) for i in range(120)]
    spends += [(f"l{i:03d}", 1.0 + i / 100) for i in range(80)]
    ev = _spend_events(spark, spends)
    exact = {r.user_id: r.decile for r in spend.user_spend_decile(ev).collect()}
    approx = {r.user_id: r.decile for r in spend.approx_user_spend_decile(ev, bands=20).collect()}
    assert approx == exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_forms_meet_their_bounds(spark, folder):
    path = data_dir(folder)
    exact = {r.user_id: r.decile for r in jobs.user_spend_decile_job(spark, path).collect()}
    approx = {r.user_id: r.decile for r in jobs.approx_user_spend_decile_job(spark, path).collect()}
    assert approx == exact
    hours_exact = {r.hour: r.users for r in jobs.hourly_users_job(spark, path).collect()}
    hours_approx = {r.hour: r.users for r in jobs.approx_hourly_users_job(spark, path).collect()}
    for h, u in hours_exact.items():
        assert abs(hours_approx[h] - u) <= 0.05 * u and (hours_approx[h] == 0) == (u == 0)
    events = jobs._events(spark, path)
    counts = trailing.trailing_counts(events)
    totals = {(r.dimension, r.window_end): r.w for r in counts.groupBy("dimension", "window_end").agg(F.sum("views").alias("w")).collect()}
    by_anchor = defaultdict(dict)
    for r in counts.collect():
        by_anchor[(r.dimension, r.window_end)][r.key] = r.views
    approx_rows = defaultdict(list)
    for r in trailing.approx_trailing_top_views(events).collect():
        approx_rows[(r.dimension, r.window_end)].append(r)
    assert set(approx_rows) == set(by_anchor)
    for anchor, rows in approx_rows.items():
        w, exact_counts = totals[anchor], by_anchor[anchor]
        c10 = sorted(exact_counts.values(), reverse=True)[9] if len(exact_counts) >= 10 else 0
        assert len(rows) <= 10
        for r in rows:
            assert abs(r.views - exact_counts[r.label]) <= 0.005 * w
            assert exact_counts[r.label] >= c10 - 0.01 * w
        reported = {r.label for r in rows}
        assert all(key in reported for key, c in exact_counts.items() if c > c10 + 0.01 * w)


def test_sparse_offsets_still_give_balanced_chunks(spark):
    ev, cats, brands = random_views(spark, 9, n=200, span=100)
    sparse = ev.withColumn("log_offset", F.col("log_offset") * 1_000_003 + 17)
    width = lateness.chunk_width(sparse, rows_per_chunk=20)
    offsets = sorted(r.log_offset for r in sparse.select("log_offset").collect())
    per_chunk = Counter((o - (o % width)) for o in offsets)
    assert len(per_chunk) <= 200 // 20 + 1 and max(per_chunk.values()) <= 21
    a = spark_rows(lateness.late_event_status(sparse, window_ms=20))
    b = spark_rows(lateness.late_event_status(sparse, window_ms=20, chunk=width * 3))
    assert_same(a, b, "chunk widths")


def test_closed_form_decile_sizes_match_positions_for_every_count_to_3000(spark):
    sizes = spark.range(0, 3001).select(F.col("id").alias("n"), F.inline(spend.decile_sizes(F.col("id"))))
    got = defaultdict(dict)
    for r in sizes.collect():
        got[r.n][r.decile] = r.customers
    for n in range(0, 3001):
        want = Counter(10 * i // n for i in range(n)) if n else Counter()
        assert [got[n][d] for d in range(10)] == [want.get(d, 0) for d in range(10)], n


def test_window_counts_of_a_busy_hour(spark):
    # Every 18 ms of one hour holds a view of the same key, so the work must not grow with the square of the points.
    points = spark.range(200_000).select(F.lit("busy").alias("key"), (F.col("id") * 18).alias("t"), F.lit(1).alias("c"))
    counts = windows.window_counts_from_points(points)
    found = counts.agg(F.count("*"), F.max("views"), F.sum("views")).first()
    # Left windows hold 1 to 200,000 views, right ones 199,999 to 1.
    assert tuple(found) == (399_999, 200_000, 200_000 * 200_000)
