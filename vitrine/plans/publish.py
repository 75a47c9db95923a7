"""Writers: publish query results to folders the way the dashboard reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.charts import chart_compaction, invalid_chart_records
from vitrine.operators.ingest import check_strict, decode_messages, rejected
from vitrine.operators.repeats import deduplicated_events
from vitrine.session import ensure_reliable_checkpoints
from vitrine.sources.event_log import event_log_path
from vitrine.streaming.ingest import ingest_rows, ingest_schema


def write_chart_topics(records: DataFrame, out_root: str) -> None:
    """Chart records ``(topic, record_key, record_value)``, one folder per topic.

    Folders are ``<out_root>/topic=<name>``. Only the topics present in
    ``records`` are replaced, so rerunning one chart's backfill leaves the
    other topics alone and replaces every record of that chart.
    """
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic")
        .parquet(out_root)
    )


def publish_restated_charts(records: DataFrame, out_root: str) -> None:
    """Put ``(topic, record_key, record_value)`` over the records of the same keys below ``out_root``.

    The layout is that of ``write_chart_topics``. Topics without a new record
    are not touched; a topic with one is written again with all its records.
    """
    spark = records.sparkSession
    columns = ["topic", "record_key", "record_value"]
    records = records.select(columns)
    topics = [r["topic"] for r in records.select("topic").distinct().collect()]
    if not topics:
        return
    published = spark.read.parquet(out_root).where(F.col("topic").isin(topics)).select(columns)
    kept = published.join(records, ["topic", "record_key"], "left_anti")
    # The files being replaced are read for this, so the merged records are kept elsewhere first.
    ensure_reliable_checkpoints(spark)
    write_chart_topics(kept.unionByName(records).checkpoint(), out_root)


def write_ingest(messages: DataFrame, out_root: str, strict: bool = False) -> None:
    """Decode once and append to the ingest table: typed events and quarantine.

    Only offsets that the table does not hold yet are written, so captures can
    be taken in one after the other, in any order and with overlaps, and a
    rerun adds nothing. The table has the layout of the stream ingest
    (partitioned by ``outcome``), so ``typed_events`` and ``quarantine`` read
    either; but a table that a stream keeps is refused, as its readers would
    not see the new files. With ``strict`` the job first fails on the first bad
    message in log order and writes nothing.
    """
    spark = messages.sparkSession
    if _exists(spark, f"{out_root}/_spark_metadata"):
        raise ValueError(f"{out_root} is kept by a stream ingest; choose another folder")
    if _exists(spark, out_root):
        known = spark.read.schema(ingest_schema()).parquet(out_root).select("log_offset")
        messages = messages.join(known, "log_offset", "left_anti")
    if strict:
        check_strict(rejected(decode_messages(messages)))
    ingest_rows(messages).write.mode("append").partitionBy("outcome").parquet(out_root)


def write_deduplicated_archive(events: DataFrame, out_root: str) -> None:
    """Write the archive without repeated events as the event table of a new data folder.

    Every query runs on ``out_root`` as on the original folder. An archive that
    is already there is left alone, and the job fails.
    """
    deduplicated_events(events).write.parquet(event_log_path(out_root))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def merge_chart_table(table: DataFrame, changes: DataFrame) -> DataFrame:
    """A keyed chart table after applying newer changelog records.

    ``table`` holds ``(topic, record_key, log_offset, record_value)`` as
    ``chart_compaction`` returns it. New keys are inserted, changed keys
    replaced and keys whose newest record is null deleted: the newest
    ``log_offset`` per key wins, as when applying the records in order.
    """
    current = table.select(
        "log_offset", "topic", "record_key", "record_value", F.lit(None).cast("timestamp").alias("publish_time")
    )
    return chart_compaction(current.unionByName(changes.select(*current.columns)))


def write_chart_quarantine(changelog: DataFrame, out: str) -> None:
    """Chart records a dashboard cannot draw, with their offsets."""
    invalid_chart_records(changelog).write.mode("overwrite").parquet(out)


def write_chart_records_kafka(records: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Publish chart records to their Kafka topics: key ``record_key``, value ``record_value``.

    Each record goes to the topic named in its ``topic`` column. Needs the
    ``spark-sql-kafka`` package on the classpath. The Kafka sink may repeat a
    record after a failure; each record is a keyed, absolute value, so a
    repeat leaves a compacted topic unchanged.
    """
    writer = (
        records.select(
            "topic",
            F.col("record_key").alias("key"),
            F.col("record_value").alias("value"),
        )
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
