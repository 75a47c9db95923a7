"""Running aggregates over the event stream that never expire.

Lifetime totals take no watermark: no row is dropped for lateness and no
running total is ever evicted, so state grows with users (one row per
user, and one per user and hour for the hourly distinct count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from vitrine.functions.labels import FREQUENCY_BUCKETS
from vitrine.functions.time import utc_hour_label
from vitrine.operators.filters import active_events, paid_purchase_events, purchase_events
from vitrine.operators.spend import SPEND_TYPE, rounded_price
from vitrine.streaming.state_functions import bucket_moves


def hourly_users_stream(events: DataFrame) -> DataFrame:
    """``(hour, users)``: exact distinct users per UTC hour, any lateness accepted.

    The de-duplication keeps one state row per (hour, user) forever, so a
    user seen again in a later batch, or a repeated row, adds nothing.
    """
    pairs = active_events(events).select(utc_hour_label("event_time").alias("hour"), "user_id")
    return pairs.dropDuplicates(["hour", "user_id"]).groupBy("hour").agg(F.count(F.lit(1)).alias("users"))


def purchase_counts_stream(events: DataFrame) -> DataFrame:
    """``(user_id, purchases)``: running lifetime purchase count per user."""
    return purchase_events(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))


def user_spend_stream(events: DataFrame) -> DataFrame:
    """``(user_id, spend)``: running exact lifetime spend per paying customer."""
    paid = paid_purchase_events(events).select("user_id", rounded_price().alias("amount"))
    return paid.groupBy("user_id").agg(F.sum("amount").cast(SPEND_TYPE).alias("spend"))


def customer_count_stream(events: DataFrame) -> DataFrame:
    """One row ``n``: distinct paying customers so far (a de-duplicated running count)."""
    customers = paid_purchase_events(events).select("user_id").dropDuplicates(["user_id"])
    return customers.groupBy().agg(F.count(F.lit(1)).alias("n"))


def frequency_bucket_stream(events: DataFrame) -> DataFrame:
    """``(position, users)``: buyers per bucket of their current purchase count.

    Each user's count lives in Spark's state store; when a batch moves a user
    to a higher bucket the state function emits one move, and the moves are
    summed into the four bucket totals (a user leaves its old bucket).
    """
    purchases = purchase_events(events).select("user_id")
    moves = purchases.groupBy("user_id").applyInPandasWithState(
        bucket_moves([(pos, lo, hi) for pos, lo, hi, _ in FREQUENCY_BUCKETS]),
        "from_position int, to_position int",
        "purchases long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    signed = moves.select(
        F.explode(
            F.array(
                F.struct(F.col("from_position").alias("position"), F.lit(-1).alias("delta")),
                F.struct(F.col("to_position").alias("position"), F.lit(1).alias("delta")),
            )
        ).alias("m")
    ).where(F.col("m.position") >= 0)
    return signed.groupBy(F.col("m.position").alias("position")).agg(
        F.sum(F.col("m.delta")).cast("long").alias("users")
    )
