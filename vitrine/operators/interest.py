"""What users do with the categories and brands they look at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.time import MICROS_PER_HOUR, floor_div
from vitrine.operators.filters import PURCHASE, VIEW, active_events
from vitrine.operators.trailing import DIMENSIONS
from vitrine.operators.windows import TOP_K

CART = "cart"
# Most keys of one user that a single task pairs with all the others of that user.
KEYS_PER_PART = 500


def _keyed(events: DataFrame, dimensions) -> DataFrame:
    """``events`` once per non-null dimension, as ``dimension`` and ``key``."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("key")) for d in dimensions])
    return events.select("user_id", "event_type", "event_time", F.inline(pairs)).where(F.col("key").isNotNull())


def purchase_funnel(events: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """``(dimension, key, viewers, carters, buyers)``: distinct users who get as far as each step.

    A carter put the key into the cart at or after a view of it, a buyer
    purchased it at or after such a cart event. What counts is a user's first
    view, the first cart event from then on, and the last purchase. Only in the
    hour of the first view does the order of single events matter, so events
    are ordered within hours, which spreads a busy user over tasks, and hours
    are then put together.
    """
    steps = _keyed(active_events(events).where(F.col("event_type").isin(VIEW, CART, PURCHASE)), dimensions)
    t = F.unix_micros("event_time")

    def time_of(step: str):
        return F.when(F.col("event_type") == step, t)

    user = ["dimension", "key", "user_id"]
    steps = steps.withColumn("hour", floor_div(t, MICROS_PER_HOUR))
    # The frame holds all rows up to the current time, those at the same time included.
    viewed = F.min(time_of(VIEW)).over(Window.partitionBy(*user, "hour").orderBy("event_time"))
    hours = (
        steps.withColumn("viewed", viewed)
        .groupBy(*user, "hour")
        .agg(
            F.min(time_of(VIEW)).alias("view"),
            F.min(time_of(CART)).alias("cart"),
            F.min(F.when(F.col("viewed").isNotNull(), time_of(CART))).alias("cart_after_view"),
            F.max(time_of(PURCHASE)).alias("purchase"),
        )
    )
    first_hour = floor_div("first_view", MICROS_PER_HOUR)
    cart = F.when(F.col("hour") == first_hour, F.col("cart_after_view")).when(F.col("hour") > first_hour, F.col("cart"))
    users = (
        hours.withColumn("first_view", F.min("view").over(Window.partitionBy(*user)))
        .where(F.col("first_view").isNotNull())
        .groupBy(*user)
        .agg(F.min(cart).alias("cart"), F.max("purchase").alias("purchase"))
    )
    return users.groupBy("dimension", "key").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("cart").alias("carters"),
        F.count_if(F.col("purchase") >= F.col("cart")).alias("buyers"),
    )


def viewed_together(
    events: DataFrame, k: int = TOP_K, dimensions=DIMENSIONS, keys_per_part: int = KEYS_PER_PART
) -> DataFrame:
    """``(dimension, key, rank, related_key, common_viewers, similarity)``: the ``k`` keys with most shared viewers.

    Similarity is the number of users who viewed both keys over those who viewed
    either; ties go by key. Each user's distinct keys are paired once and
    counted before the shuffle. The keys of a user with very many are dealt
    over several tasks.
    """
    views = _keyed(active_events(events).where(F.col("event_type") == VIEW), dimensions)
    seen = views.select("dimension", "user_id", "key").distinct()
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("dimension", "user_id")) / keys_per_part).cast("int")
    seen = seen.withColumn("parts", parts)
    dealt = seen.select("dimension", "user_id", F.col("key").alias("a"), F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"))
    copied = seen.select(
        "dimension", "user_id", F.col("key").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    common = (
        dealt.join(copied, ["dimension", "user_id", "part"])
        .where(F.col("a") < F.col("b"))
        .groupBy("dimension", "a", "b")
        .agg(F.count(F.lit(1)).alias("common_viewers"))
    )
    viewers = seen.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("viewers"))
    for side in ("a", "b"):
        common = common.join(viewers.select("dimension", F.col("key").alias(side), F.col("viewers").alias(f"{side}_viewers")), ["dimension", side])
    either = F.col("a_viewers") + F.col("b_viewers") - F.col("common_viewers")
    sides = F.array(
        F.struct(F.col("a").alias("key"), F.col("b").alias("related_key")),
        F.struct(F.col("b").alias("key"), F.col("a").alias("related_key")),
    )
    best = Window.partitionBy("dimension", "key").orderBy(F.desc("similarity"), "related_key")
    return (
        common.select("dimension", "common_viewers", (F.col("common_viewers") / either).alias("similarity"), F.inline(sides))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("dimension", "key", "rank", "related_key", "common_viewers", "similarity")
    )


# Reference SQL (DuckDB) for the funnel and the related keys.
_KEYED_SQL = """
SELECT 'category_code' AS dimension, category_code AS key, user_id, event_type, event_time FROM event_log
WHERE category_code IS NOT NULL AND user_id IS NOT NULL
UNION ALL
SELECT 'brand', brand, user_id, event_type, event_time FROM event_log WHERE brand IS NOT NULL AND user_id IS NOT NULL
"""
PURCHASE_FUNNEL_SQL = f"""
WITH e AS ({_KEYED_SQL}),
v AS (SELECT dimension, key, user_id, min(event_time) AS t FROM e WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT dimension, key, user_id, min(e.event_time) AS t FROM e JOIN v USING (dimension, key, user_id)
      WHERE event_type = 'cart' AND e.event_time >= v.t GROUP BY ALL),
p AS (SELECT DISTINCT dimension, key, user_id FROM e JOIN c USING (dimension, key, user_id)
      WHERE event_type = 'purchase' AND e.event_time >= c.t)
SELECT dimension, key, count(*) AS viewers, count(c.t) AS carters, count(p.user_id) AS buyers
FROM v LEFT JOIN c USING (dimension, key, user_id) LEFT JOIN p USING (dimension, key, user_id)
GROUP BY dimension, key
"""
VIEWED_TOGETHER_SQL = f"""
WITH s AS (SELECT DISTINCT dimension, key, user_id FROM ({_KEYED_SQL}) WHERE event_type = 'view'),
n AS (SELECT dimension, key, count(*) AS viewers FROM s GROUP BY ALL),
p AS (SELECT a.dimension, a.key, b.key AS related_key, count(*) AS common_viewers
      FROM s a JOIN s b ON a.dimension = b.dimension AND a.user_id = b.user_id AND a.key <> b.key GROUP BY ALL),
r AS (SELECT p.*, common_viewers / (a.viewers + b.viewers - common_viewers) AS similarity
      FROM p JOIN n a ON a.dimension = p.dimension AND a.key = p.key
             JOIN n b ON b.dimension = p.dimension AND b.key = p.related_key)
SELECT dimension, key, row_number() OVER (PARTITION BY dimension, key ORDER BY similarity DESC, related_key) AS rank,
       related_key, common_viewers, similarity
FROM r QUALIFY rank <= 10
"""
