"""A topic whose partitions number their own messages, taken in by any interleaving, and captures taken in by turns."""

import pytest
from conftest import data_dir
from helpers import assert_same, spark_rows
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.operators.ingest import ingest_json_events, rejected_messages
from vitrine.plans.publish import write_ingest
from vitrine.plans.streams import partitioned_ingest
from vitrine.sources import read_wire_messages, read_wire_messages_stream
from vitrine.streaming.ingest import PARTITIONED, quarantine, start_ingest, typed_events


@pytest.mark.parametrize("interleaved", [True, False])
def test_partitions_are_taken_in_once(spark, scratch, interleaved):
    messages = read_wire_messages(spark, data_dir("odd"))
    offset = F.row_number().over(Window.partitionBy("log_partition").orderBy("log_offset")) - 1
    numbered = messages.withColumn("partition_offset", offset.cast("long")).cache()
    # Either all partitions side by side, or one after the other.
    part = F.floor(F.col("partition_offset") / 50) if interleaved else F.floor(F.col("log_partition") / 3)
    parts = numbered.select(*PARTITIONED, "msg_value", part.alias("part")).cache()
    numbers = sorted(r.part for r in parts.select("part").distinct().collect())
    assert len(numbers) > 2
    # Stopped twice: more of the topic has come each time.
    for some in (numbers[:1], numbers[1:2], numbers[2:]):
        chosen = parts.where(F.col("part").isin(some)).drop("part")
        chosen.repartition(3).write.mode("append").parquet(f"{scratch}/topic")
        got = partitioned_ingest(spark, f"{scratch}/topic", scratch, max_files_per_trigger=2)
    keys = numbered.select("log_offset", *PARTITIONED)
    want = keys.join(ingest_json_events(messages), "log_offset").drop("log_offset")
    assert_same(spark_rows(got), spark_rows(want.select(got.columns)), "events")
    bad = quarantine(spark, f"{scratch}/ingest", PARTITIONED)
    want = keys.join(rejected_messages(messages), "log_offset").select(bad.columns)
    assert_same(spark_rows(bad), spark_rows(want), "quarantine")


def test_captures_in_turn_give_their_union(spark, scratch):
    messages = read_wire_messages(spark, data_dir("sf0.001"))
    middle = messages.approxQuantile("log_offset", [0.3, 0.6], 0.01)
    table = f"{scratch}/table"
    write_ingest(messages.where(F.col("log_offset") > middle[0]), table)
    for _ in range(2):
        write_ingest(messages.where(F.col("log_offset") < middle[1]), table)
    assert_same(spark_rows(typed_events(spark, table)), spark_rows(ingest_json_events(messages)), "events")
    assert_same(spark_rows(quarantine(spark, table)), spark_rows(rejected_messages(messages)), "quarantine")


def test_a_table_kept_by_a_stream_is_refused(spark, scratch):
    stream = read_wire_messages_stream(spark, data_dir("sf0.001"))
    start_ingest(stream, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    with pytest.raises(ValueError, match="kept by a stream"):
        write_ingest(read_wire_messages(spark, data_dir("sf0.001")), f"{scratch}/table")
