"""Streams equal the batch queries over several micro-batches, across restarts."""

import os
import time

import duckdb
import pytest
from conftest import data_dir
from events import events, ms
from helpers import assert_same, spark_rows
from pyspark.sql import functions as F

from vitrine.functions.labels import BRAND_VIEWS, CATEGORY_VIEWS, CHART_TOPICS, DECILE, HOURLY_USERS, PURCHASE_FREQUENCY
from vitrine.operators import charts, ingest, purchases, spend, users, windows
from vitrine.sources import event_source, read_event_log, read_event_log_stream, read_wire_messages, read_wire_messages_stream
from vitrine.streaming.aggregates import purchase_counts_stream, user_spend_stream
from vitrine.streaming.changelog import current_values, start_changelog
from vitrine.streaming.charts import start_decile_chart, start_hourly_users_chart, start_purchase_frequency_chart
from vitrine.streaming.ingest import quarantine, start_ingest, typed_events, typed_events_stream
from vitrine.streaming.sinks import read_batches, read_published, write_batch
from vitrine.streaming.windows import current_window_counts, start_views_chart, start_window_counts


def split_table(source: str, table: str, target_dir: str, parts: int, order: str = "log_offset"):
    """Copy a table into ``parts`` files of consecutive rows, oldest first; returns the file paths."""
    folder = os.path.join(target_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    src = os.path.join(source, f"{table}.parquet")
    n = con.sql(f"SELECT count(*) FROM read_parquet('{src}')").fetchall()[0][0]
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{src}') ORDER BY {order}, log_offset LIMIT {hi - lo} OFFSET {lo}) "
            f"TO '{path}' (FORMAT parquet)"
        )
        paths.append(path)
    return paths


def stage(paths, keep):
    """Let the first ``keep`` files arrive in the table folder, oldest first; hold back the rest."""
    now = time.time()
    for i, p in enumerate(paths):
        held = os.path.join(os.path.dirname(os.path.dirname(p)), "held-" + os.path.basename(p))
        if i < keep and os.path.exists(held):
            os.rename(held, p)
        elif i >= keep and os.path.exists(p):
            os.rename(p, held)
        if i < keep:
            os.utime(p, (now - 1000 + i, now - 1000 + i))


def committed_batches(table_root: str) -> int:
    log = os.path.join(table_root, "_spark_metadata")
    return len([f for f in os.listdir(log) if f.split(".")[0].isdigit()])


def test_ingest_stream_survives_a_restart(spark, scratch):
    paths = split_table(data_dir("sf0.001"), "wire_messages", scratch, 4)
    out = os.path.join(scratch, "out")
    for keep in (2, 4, 4):
        stage(paths, keep)
        q = start_ingest(
            read_wire_messages_stream(spark, scratch, max_files_per_trigger=1),
            f"{out}/ingest",
            f"{out}/checkpoint",
        )
        q.awaitTermination()
    batch = read_wire_messages(spark, data_dir("sf0.001"))
    assert_same(spark_rows(typed_events(spark, f"{out}/ingest")), spark_rows(ingest.ingest_json_events(batch)), "events")
    assert_same(spark_rows(quarantine(spark, f"{out}/ingest")), spark_rows(ingest.rejected_messages(batch)), "rejects")
    assert committed_batches(f"{out}/ingest") == 4


def test_replayed_batch_is_written_once(spark, scratch):
    df = spark.range(5)
    write_batch(df, scratch + "/t", 7)
    write_batch(df, scratch + "/t", 7)
    assert spark.read.parquet(scratch + "/t").count() == 5


def _published(spark, root, topics):
    return charts.chart_series_rows(read_published(spark, root, topics))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chart_streams_equal_batch_after_restarts(spark, scratch, folder):
    paths = split_table(data_dir(folder), "event_log", scratch, 5)
    out = os.path.join(scratch, "out")
    for keep in (2, 5):
        stage(paths, keep)
        for start, name in [
            (start_hourly_users_chart, HOURLY_USERS),
            (start_purchase_frequency_chart, PURCHASE_FREQUENCY),
            (start_decile_chart, DECILE),
        ]:
            stream = read_event_log_stream(spark, scratch, max_files_per_trigger=1)
            start(stream, f"{out}/topics", f"{out}/checkpoints/{name}").awaitTermination()
    archive = read_event_log(spark, data_dir(folder))
    got = _published(spark, f"{out}/topics", [HOURLY_USERS, PURCHASE_FREQUENCY, DECILE])
    hourly = got.where(F.col("topic") == HOURLY_USERS).select(F.col("label").alias("hour"), F.col("value").alias("users"))
    assert_same(spark_rows(hourly), spark_rows(users.hourly_users(archive)), "hourly")
    freq = got.where(F.col("topic") == PURCHASE_FREQUENCY).select("position", "label", F.col("value").alias("users"))
    assert_same(spark_rows(freq), spark_rows(purchases.purchase_frequency(archive)), "frequency")
    dec = got.where(F.col("topic") == DECILE).select(F.col("position").alias("decile"), "label", F.col("value").alias("customers"))
    assert_same(spark_rows(dec), spark_rows(spend.decile(archive)), "decile")
    # five files, one per micro-batch, across two runs
    batches = read_batches(spark, f"{out}/topics/{HOURLY_USERS}", charts_record_schema())
    assert batches.select("batch_id").distinct().count() == 5


def charts_record_schema():
    from vitrine.streaming.sinks import RECORD_SCHEMA

    return RECORD_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_aggregates_equal_batch(spark, scratch, folder):
    paths = split_table(data_dir(folder), "event_log", scratch, 3)
    stage(paths, 3)
    archive = read_event_log(spark, data_dir(folder))
    for build, keys, batch in [
        (purchase_counts_stream, ["user_id"], purchases.user_purchase_counts(archive)),
        (user_spend_stream, ["user_id"], spend.user_total_spend(archive)),
    ]:
        root = os.path.join(scratch, build.__name__)
        stream = read_event_log_stream(spark, scratch, max_files_per_trigger=1)
        start_changelog(build(stream), f"{root}/log", f"{root}/ckpt").awaitTermination()
        log = read_batches(spark, f"{root}/log", batch.schema)
        assert_same(spark_rows(current_values(log, keys)), spark_rows(batch), build.__name__)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_stream_equals_batch_on_time_ordered_input(spark, scratch, folder):
    paths = split_table(data_dir(folder), "event_log", scratch, 4, order="event_time")
    stage(paths, 4)
    out = os.path.join(scratch, "out")
    stream = read_event_log_stream(spark, scratch, max_files_per_trigger=1)
    start_views_chart(stream, [CATEGORY_VIEWS, BRAND_VIEWS], f"{out}/topics", f"{out}/counts", f"{out}/ckpt").awaitTermination()
    archive = read_event_log(spark, data_dir(folder))
    current = current_window_counts(spark, f"{out}/counts")
    for dim, batch in [("brand", windows.brand_window_counts(archive)), ("category_code", windows.category_window_counts(archive))]:
        assert_same(spark_rows(current.where(F.col("dimension") == dim).drop("dimension")), spark_rows(batch), dim)
    counts_only = os.path.join(scratch, "counts-only")
    start_window_counts(
        read_event_log_stream(spark, scratch, max_files_per_trigger=1), ["brand"], f"{counts_only}/log", f"{counts_only}/ck"
    ).awaitTermination()
    assert_same(
        spark_rows(current_window_counts(spark, f"{counts_only}/log").drop("dimension")),
        spark_rows(windows.brand_window_counts(archive)),
        "counts-only stream",
    )
    published = charts.chart_compaction(read_published(spark, f"{out}/topics", [CATEGORY_VIEWS, BRAND_VIEWS])).select(
        "topic", "record_key", "record_value"
    )
    batch_charts = charts.dashboard(event_source(archive)).where(F.col("topic").isin(CATEGORY_VIEWS, BRAND_VIEWS))
    assert_same(
        spark_rows(published, json_cols=("record_value",)),
        spark_rows(batch_charts, json_cols=("record_value",)),
        "charts",
    )


def test_a_replay_of_many_days_keeps_only_open_windows_by_day(spark, scratch):
    out = os.path.join(scratch, "out")
    stream = read_event_log_stream(spark, data_dir("sf0.001"))
    start_window_counts(stream, ["brand"], f"{out}/counts", f"{out}/ckpt").awaitTermination()
    days = [name for name in os.listdir(f"{out}/counts/batch_id=0") if name.startswith("window_day=")]
    assert len(days) <= 3
    archive = read_event_log(spark, data_dir("sf0.001"))
    counts = current_window_counts(spark, f"{out}/counts").drop("dimension")
    assert_same(spark_rows(counts), spark_rows(windows.brand_window_counts(archive)), "brand")


def test_late_and_expired_views_follow_the_no_grace_rule(spark, scratch):
    batches = [
        [("10:00", "view", None, "A", "u", 1)],
        [("12:00", "view", None, "A", "u", 1)],
        [("12:00", "view", None, "B", "u", 1)],
        [("11:30", "view", None, "A", "u", 1), ("10:00", "view", None, "A", "u", 1), ("12:00", "view", None, "A", "u", 1)],
    ]
    folder = os.path.join(scratch, "event_log.parquet")
    now = time.time()
    for i, rows in enumerate(batches):
        path = os.path.join(scratch, f"b{i}")
        events(spark, rows).coalesce(1).write.parquet(path)
        (part,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        os.rename(os.path.join(path, part), target)
        os.utime(target, (now - 100 + i, now - 100 + i))
    out = os.path.join(scratch, "out")
    stream = read_event_log_stream(spark, scratch, max_files_per_trigger=1)
    start_views_chart(stream, BRAND_VIEWS, f"{out}/topics", f"{out}/counts", f"{out}/ckpt").awaitTermination()
    got = {(r.key, r.window_start, r.views) for r in current_window_counts(spark, f"{out}/counts").collect()}
    assert got == {
        ("A", ms("09:00"), 1),
        ("A", ms("11:00"), 3),
        ("A", ms("11:30") + 1, 2),
        ("B", ms("11:00"), 1),
    }


def test_dashboard_app_decodes_once_and_keeps_all_charts(spark, scratch):
    paths = split_table(data_dir("sf0.001"), "wire_messages", scratch, 2)
    stage(paths, 2)
    out = os.path.join(scratch, "out")
    start_ingest(read_wire_messages_stream(spark, scratch, 1), f"{out}/ingest", f"{out}/ck").awaitTermination()
    for name, start in [
        (HOURLY_USERS, start_hourly_users_chart),
        (PURCHASE_FREQUENCY, start_purchase_frequency_chart),
        (DECILE, start_decile_chart),
    ]:
        start(typed_events_stream(spark, f"{out}/ingest"), f"{out}/topics", f"{out}/c-{name}").awaitTermination()
    decoded = ingest.ingest_json_events(read_wire_messages(spark, data_dir("sf0.001")))
    current = charts.chart_compaction(read_published(spark, f"{out}/topics", CHART_TOPICS)).select(
        "topic", "record_key", "record_value"
    )
    want = charts.single_chart_records(charts.chart_payload(decoded))
    assert_same(spark_rows(current, json_cols=("record_value",)), spark_rows(want, json_cols=("record_value",)), "dashboard")


def test_a_stop_in_the_middle_of_a_batch_loses_and_repeats_nothing(spark, scratch):
    """A strict run fails inside a micro-batch after tasks wrote files; a restart completes it."""
    paths = split_table(data_dir("sf0.001"), "wire_messages", scratch, 3)
    stage(paths, 3)
    out = os.path.join(scratch, "out")
    q = start_ingest(read_wire_messages_stream(spark, scratch, 1), f"{out}/ingest", f"{out}/ck", strict=True)
    with pytest.raises(Exception):
        q.awaitTermination()
    # nothing of the failed batch is visible
    assert typed_events(spark, f"{out}/ingest").count() + quarantine(spark, f"{out}/ingest").count() < 770
    start_ingest(read_wire_messages_stream(spark, scratch, 1), f"{out}/ingest", f"{out}/ck").awaitTermination()
    batch = read_wire_messages(spark, data_dir("sf0.001"))
    assert_same(spark_rows(typed_events(spark, f"{out}/ingest")), spark_rows(ingest.ingest_json_events(batch)), "events")
    assert_same(spark_rows(quarantine(spark, f"{out}/ingest")), spark_rows(ingest.rejected_messages(batch)), "rejects")


def test_chart_stream_failing_mid_publish_is_redone_on_restart(spark, scratch, monkeypatch):
    import vitrine.streaming.charts as chart_streams

    paths = split_table(data_dir("sf0.001"), "event_log", scratch, 3)
    stage(paths, 3)
    out = os.path.join(scratch, "out")
    real_publish = chart_streams.publish_records

    def fail_on_second_batch(records, root, batch_id, topics):
        if batch_id == 1:
            # write part of the batch's output, then stop as a crash would
            records.limit(0).write.mode("overwrite").parquet(f"{root}/{topics[0]}/batch_id=1")
            raise RuntimeError("stopped while publishing batch 1")
        real_publish(records, root, batch_id, topics)

    monkeypatch.setattr(chart_streams, "publish_records", fail_on_second_batch)
    q = start_purchase_frequency_chart(read_event_log_stream(spark, scratch, 1), f"{out}/topics", f"{out}/ck")
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(chart_streams, "publish_records", real_publish)
    start_purchase_frequency_chart(read_event_log_stream(spark, scratch, 1), f"{out}/topics", f"{out}/ck").awaitTermination()
    got = _published(spark, f"{out}/topics", [PURCHASE_FREQUENCY]).select("position", "label", F.col("value").alias("users"))
    archive = read_event_log(spark, data_dir("sf0.001"))
    assert_same(spark_rows(got), spark_rows(purchases.purchase_frequency(archive)), "frequency after restart")


def test_continuous_dashboard_app_publishes_all_five_charts(spark, scratch):
    from vitrine.streaming.app import start_dashboard_app

    paths = split_table(data_dir("sf0.001"), "wire_messages", scratch, 1)
    stage(paths, 1)
    out = os.path.join(scratch, "app")
    queries = start_dashboard_app(spark, scratch, out, processing_time="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        for q in queries[1:]:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    decoded = ingest.ingest_json_events(read_wire_messages(spark, data_dir("sf0.001")))
    current = charts.chart_compaction(read_published(spark, f"{out}/topics", CHART_TOPICS)).select(
        "topic", "record_key", "record_value"
    )
    assert_same(
        spark_rows(current, json_cols=("record_value",)),
        spark_rows(charts.dashboard(decoded), json_cols=("record_value",)),
        "continuous dashboard",
    )
