"""Update streams of running aggregates, written under the micro-batch number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.streaming.sinks import write_batch


def start_changelog(
    aggregate: DataFrame, root: str, checkpoint: str, available_now: bool = True, processing_time=None
) -> StreamingQuery:
    """Emit every changed aggregate row in ``update`` mode to ``root/batch_id=<n>``."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, root, batch_id)

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds"
    )
    return writer.start()


def current_values(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Latest value per key: the row of the highest batch id (partial ``max_by``)."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
