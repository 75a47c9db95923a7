"""Writers: topic folders, ingest with quarantine and strict mode, keyed chart-table merges."""

import os

import pytest
from conftest import data_dir
from helpers import assert_same, spark_rows
from pyspark.sql import functions as F

from vitrine.__main__ import main
from vitrine.operators import charts, ingest
from vitrine.operators.ingest import RejectedMessageError
from vitrine.plans.publish import merge_chart_table, write_chart_topics, write_ingest
from vitrine.sources import event_source, read_chart_changelog, read_event_log, read_wire_messages
from vitrine.streaming.ingest import quarantine, typed_events


def test_dashboard_writes_one_folder_per_topic_and_reruns_replace(spark, scratch):
    path = data_dir("sf0.001")
    records = charts.dashboard(event_source(read_event_log(spark, path)))
    out = os.path.join(scratch, "topics")
    write_chart_topics(records, out)
    write_chart_topics(records.where(F.col("topic") == "decile"), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("topic="))
    assert folders == sorted(f"topic={t}" for t in ["brand_views", "category_views", "decile", "hourly_users", "purchase_frequency"])
    back = spark.read.parquet(out).select("topic", "record_key", "record_value")
    assert_same(spark_rows(back), spark_rows(records), "topics")


def test_ingest_writer_and_strict_mode(spark, scratch):
    path = data_dir("sf0.001")
    msgs = read_wire_messages(spark, path)
    write_ingest(msgs, f"{scratch}/ingest")
    write_ingest(msgs, f"{scratch}/ingest")
    events = typed_events(spark, f"{scratch}/ingest")
    rejects = quarantine(spark, f"{scratch}/ingest")
    assert events.count() + rejects.count() == msgs.count()
    assert events.select("log_offset").distinct().count() == events.count()
    assert_same(spark_rows(events), spark_rows(ingest.ingest_json_events(msgs)), "events")
    assert_same(spark_rows(rejects), spark_rows(ingest.rejected_messages(msgs)), "rejects")
    with pytest.raises(RejectedMessageError):
        write_ingest(msgs, f"{scratch}/strict", strict=True)
    assert not os.path.exists(f"{scratch}/strict")


def test_merging_changelog_slices_equals_compacting_all_of_it(spark):
    log = read_chart_changelog(spark, data_dir("odd"))
    cut = log.approxQuantile("log_offset", [0.5], 0)[0]
    first = charts.chart_compaction(log.where(F.col("log_offset") <= cut))
    merged = merge_chart_table(first, log.where(F.col("log_offset") > cut))
    assert_same(spark_rows(merged), spark_rows(charts.chart_compaction(log)), "merge")


def test_command_line_runs_a_query(spark, scratch):
    main(["query", "hourly_users", "--data", data_dir("sf0.001"), "--out", f"{scratch}/hourly"])
    assert spark.read.parquet(f"{scratch}/hourly").count() == 24


def test_command_line_dashboard_and_ingest(spark, scratch):
    path = data_dir("sf0.001")
    main(["dashboard", "--data", path, "--out", f"{scratch}/topics"])
    topics = {r.topic for r in spark.read.parquet(f"{scratch}/topics").select("topic").distinct().collect()}
    assert topics == {"category_views", "brand_views", "hourly_users", "purchase_frequency", "decile"}
    main(["ingest", "--data", path, "--out", f"{scratch}/ingest"])
    n = typed_events(spark, f"{scratch}/ingest").count() + quarantine(spark, f"{scratch}/ingest").count()
    assert n == read_wire_messages(spark, path).count()
