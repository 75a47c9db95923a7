"""Events that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.event_log import EVENT_COLUMNS

CONTENT = EVENT_COLUMNS[1:]


def deduplicated_events(events: DataFrame) -> DataFrame:
    """One row per distinct event: that with the lowest ``log_offset``, and its number of ``copies``.

    Events are equal if everything but their place in the log is. Null equals
    null, NaN equals NaN and 0.0 equals -0.0; text is compared exactly. Grouping
    treats prices in this way, so the kept row's own price is carried beside the
    key. Copies are counted before the shuffle, so an event sent millions of
    times moves one row per task.
    """
    return (
        events.withColumnRenamed("price", "_price")
        .groupBy(*CONTENT[:-1], "_price")
        .agg(
            F.min(F.struct("log_offset", F.col("_price").alias("price"))).alias("kept"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("kept.log_offset", *CONTENT[:-1], "kept.price", "copies")
    )


# Reference SQL (DuckDB): NaN equals itself there too; adding 0.0 makes -0.0 positive.
DEDUPLICATED_EVENTS_SQL = """
SELECT min(log_offset) AS log_offset, event_time, event_type, category_code, brand, user_id,
       arg_min(price, log_offset) AS price, count(*) AS copies
FROM event_log GROUP BY event_time, event_type, category_code, brand, user_id, price + 0.0
"""
