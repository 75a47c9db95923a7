"""Lifetime purchase counts per user and the purchase-frequency buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.labels import FREQUENCY_BUCKETS, frequency_label, frequency_position
from vitrine.operators.filters import purchase_events


def user_purchase_counts(events: DataFrame) -> DataFrame:
    """``(user_id, purchases)``: purchase rows per user, repeats counted."""
    return purchase_events(events).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))


def user_frequency_bucket(events: DataFrame) -> DataFrame:
    """Each buyer with its purchase count and bucket position and label."""
    counts = user_purchase_counts(events)
    position = frequency_position(F.col("purchases")).cast("int")
    return counts.select("user_id", "purchases", position.alias("position")).withColumn(
        "label", frequency_label(F.col("position"))
    )


def users_per_frequency_bucket(events: DataFrame) -> DataFrame:
    """Buyers per bucket of their lifetime count; only non-empty buckets."""
    return (
        user_frequency_bucket(events)
        .groupBy("position", "label")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def frequency_bucket_table(spark: SparkSession) -> DataFrame:
    rows = [(pos, label, lo, hi) for pos, lo, hi, label in FREQUENCY_BUCKETS]
    return spark.createDataFrame(rows, "position int, label string, lo long, hi long")


def purchase_frequency(events: DataFrame) -> DataFrame:
    """The purchase frequency chart rows: all four buckets, zero-filled.

    The per-bucket counts have at most four rows, so they are broadcast.
    """
    buckets = frequency_bucket_table(events.sparkSession).select("position", "label")
    per_bucket = users_per_frequency_bucket(events).select("position", "users")
    return (
        buckets.join(F.broadcast(per_bucket), "position", "left")
        .select("position", "label", F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    )


def purchases_per_frequency_bucket(events: DataFrame) -> DataFrame:
    """Each buyer's k-th purchase (k = 1..n) adds one to the bucket holding k.

    For a bucket ``[lo, hi]`` that is ``max(0, min(n, hi) - lo + 1)`` per
    buyer, so no per-purchase ordering is needed: one pass over the per-user
    counts, summed into four columns (a global aggregate with partial sums).
    """
    counts = user_purchase_counts(events)
    sums = []
    for pos, lo, hi, _ in FREQUENCY_BUCKETS:
        top = F.col("purchases") if hi is None else F.least(F.col("purchases"), F.lit(hi))
        sums.append(F.sum(F.greatest(top - lo + 1, F.lit(0))).alias(f"b{pos}"))
    totals = counts.agg(*sums)
    buckets = F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(label).alias("label"),
                F.coalesce(F.col(f"b{pos}"), F.lit(0)).cast("long").alias("purchases"),
            )
            for pos, _, _, label in FREQUENCY_BUCKETS
        ]
    )
    return totals.select(F.inline(buckets))


# Reference SQL (DuckDB) for the purchase-frequency queries.
_PURCHASES = "FROM event_log WHERE event_type = 'purchase' AND user_id IS NOT NULL"
_BUCKET_CASE = "CASE WHEN {n} = 1 THEN {a} WHEN {n} <= 5 THEN {b} WHEN {n} <= 10 THEN {c} ELSE {d} END"
_POSITION = _BUCKET_CASE.format(n="{n}", a=0, b=1, c=2, d=3)
_LABEL = _BUCKET_CASE.format(n="{n}", a="'1회'", b="'2-5회'", c="'6-10회'", d="'10회 이상'")
USER_PURCHASE_COUNTS_SQL = f"SELECT user_id, count(*) AS purchases {_PURCHASES} GROUP BY user_id"
USER_FREQUENCY_BUCKET_SQL = f"""
SELECT user_id, purchases, ({_POSITION.format(n='purchases')})::INTEGER AS position,
       {_LABEL.format(n='purchases')} AS label
FROM ({USER_PURCHASE_COUNTS_SQL})
"""
USERS_PER_FREQUENCY_BUCKET_SQL = f"""
SELECT position, label, count(*) AS users FROM ({USER_FREQUENCY_BUCKET_SQL}) GROUP BY position, label
"""
_ALL_BUCKETS = f"SELECT range::INTEGER AS position, {_LABEL.format(n='(CASE range WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 6 ELSE 11 END)')} AS label FROM range(4)"
PURCHASE_FREQUENCY_SQL = f"""
SELECT b.position, b.label, coalesce(u.users, 0)::BIGINT AS users
FROM ({_ALL_BUCKETS}) b LEFT JOIN ({USERS_PER_FREQUENCY_BUCKET_SQL}) u USING (position)
"""
# Literal method: number each buyer's purchases 1..n and count ordinals per bucket.
PURCHASES_PER_FREQUENCY_BUCKET_SQL = f"""
WITH ordinals AS (SELECT row_number() OVER (PARTITION BY user_id ORDER BY log_offset) AS k {_PURCHASES}),
     per AS (SELECT {_POSITION.format(n='k')} AS position, count(*) AS purchases FROM ordinals GROUP BY 1)
SELECT b.position, b.label, coalesce(per.purchases, 0)::BIGINT AS purchases
FROM ({_ALL_BUCKETS}) b LEFT JOIN per USING (position)
"""
