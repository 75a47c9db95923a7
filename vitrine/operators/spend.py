"""Customer spend: exact lifetime totals, global rank and spend deciles.

A customer is a distinct user id with at least one paid purchase (price
above zero, NaN excluded). Spend is summed as decimal(38,2) after rounding
each price half away from zero, so totals do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.functions.labels import DECILES, decile_label
from vitrine.operators.filters import paid_purchase_events
from vitrine.session import ensure_reliable_checkpoints

SPEND_TYPE = "decimal(38,2)"


def rounded_price(price: str = "price") -> F.Column:
    """Price rounded to cents, halves away from zero, as an exact decimal.

    Spark's double-to-decimal cast rounds half up on the decimal digits.
    """
    return F.col(price).cast(SPEND_TYPE)


def user_total_spend(events: DataFrame) -> DataFrame:
    """``(user_id, spend)`` per paying customer."""
    paid = paid_purchase_events(events).select("user_id", rounded_price().alias("amount"))
    return paid.groupBy("user_id").agg(F.sum("amount").cast(SPEND_TYPE).alias("spend"))


def _spend_order() -> list[F.Column]:
    # Spend descending, then user id ascending by code points (UTF-8 byte order).
    return [F.col("spend").desc(), F.col("user_id").asc()]


def global_positions(df: DataFrame, order: list[F.Column]) -> DataFrame:
    """``df`` with ``position`` (0-based place in ``order``) and ``ordered_rows``.

    A global ``row_number`` would run in a single task. Instead the rows are
    range-partitioned and sorted on ``order`` (the range bounds come from a
    sample of the whole key, so a popular leading value is split across
    tasks by the later columns), each row gets its place within its sorted
    partition, and partition offsets are the running sum of the
    per-partition counts. The sorted table is checkpointed so that the
    counts and the places come from the same materialisation.
    """
    ensure_reliable_checkpoints(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    # monotonically_increasing_id keeps the partition index above bit 33
    part = F.shiftright(F.col("_row_id"), 33)
    located = ordered.withColumn("_part", part).withColumn("_pos", F.col("_row_id") - F.shiftleft(part, 33))
    # One row per sorted partition: as small as the partition count, so broadcast.
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.col("_pos")).cast("long"))
        .withColumn("ordered_rows", F.col("_total").cast("long"))
        .drop("_row_id", "_part", "_pos", "_offset", "_total")
    )


def _ranked_customers(events: DataFrame) -> DataFrame:
    """``(user_id, spend, spend_rank, n)`` with n the number of customers."""
    ranked = global_positions(user_total_spend(events), _spend_order())
    return ranked.select(
        "user_id", "spend", (F.col("position") + 1).alias("spend_rank"), F.col("ordered_rows").alias("n")
    )


def user_spend_rank(events: DataFrame) -> DataFrame:
    """``(user_id, spend, spend_rank)``: customers in spend order, ranks 1..N.

    Ties on spend are broken by user id ascending (code-point order), so
    equal spenders get different, consecutive ranks.
    """
    return _ranked_customers(events).select("user_id", "spend", "spend_rank")


def customer_count(events: DataFrame) -> DataFrame:
    """One row, ``n``: the number of paying customers."""
    return paid_purchase_events(events).agg(F.count_distinct("user_id").alias("n"))


def user_spend_decile(events: DataFrame) -> DataFrame:
    """Decile ``floor(10 (rank - 1) / N)`` per customer; decile 0 spends most.

    Assignment is by position, so equal spenders can fall in different
    deciles and decile sizes depend only on N (not an equal-bucket tiling).
    """
    ranked = _ranked_customers(events)
    decile_of = F.call_function("div", (F.col("spend_rank") - 1) * DECILES, F.col("n"))
    return ranked.select("user_id", "spend", decile_of.cast("int").alias("decile"))


def decile_sizes(n: F.Column) -> F.Column:
    """Array of (decile, customers) structs: ceil((d+1)N/10) - ceil(dN/10)."""

    def ceil_tenths(d: F.Column) -> F.Column:
        # ceil(d * n / 10) for non-negative integers, exactly
        return F.call_function("div", d * n + (DECILES - 1), F.lit(DECILES))

    return F.transform(
        F.sequence(F.lit(0), F.lit(DECILES - 1)),
        lambda d: F.struct(
            d.cast("int").alias("decile"),
            (ceil_tenths(d + 1) - ceil_tenths(d)).cast("long").alias("customers"),
        ),
    )


def customers_per_decile(events: DataFrame) -> DataFrame:
    """Ten rows: customers per decile, from the customer count alone (0s if none)."""
    return customer_count(events).select(F.inline(decile_sizes(F.col("n"))))


def decile(events: DataFrame) -> DataFrame:
    """The decile chart rows: ten labelled bars, or no rows when there is no customer."""
    rows = customer_count(events).where(F.col("n") > 0).select(F.inline(decile_sizes(F.col("n"))))
    return rows.select("decile", decile_label(F.col("decile")).alias("label"), "customers")


def approx_user_spend_decile(events: DataFrame, bands: int = 200, accuracy: int = 10_000) -> DataFrame:
    """Spend decile per customer without sorting all customers.

    A quantile sketch (``percentile_approx``) cuts the spend range into about
    ``bands`` bands; band sizes and start positions come from a table with one
    row per band. A band that lies inside one decile gives all its customers
    that decile with no sorting. Only the few bands that straddle a decile
    edge are ranked, with the same range-partitioned sort as the exact rank,
    so a large group of equal spenders is still split across tasks. The
    sketch only decides how much is sorted: deciles come out exact, so
    strictly greater spend never gets a higher decile number.
    """
    ensure_reliable_checkpoints(events.sparkSession)
    customers = user_total_spend(events).checkpoint(eager=True)
    levels = [i / bands for i in range(1, bands)]
    edges_row = customers.agg(
        F.percentile_approx(F.col("spend").cast("double"), levels, accuracy).alias("edges")
    ).first()
    edges = sorted(set(edges_row["edges"] or []), reverse=True)
    # band 0 holds the highest spenders: the number of edges strictly above the spend
    edge_array = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    above = F.size(F.filter(edge_array, lambda e: e > F.col("spend").cast("double")))
    banded = customers.withColumn("band", above.cast("int"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    by_band = Window.orderBy("band")
    band_table = (
        sizes.withColumn("offset", F.sum("size").over(by_band) - F.col("size"))
        .withColumn("n", F.sum("size").over(Window.partitionBy()))
        .withColumn("first_decile", F.call_function("div", F.col("offset") * DECILES, F.col("n")))
        .withColumn(
            "last_decile", F.call_function("div", (F.col("offset") + F.col("size") - 1) * DECILES, F.col("n"))
        )
        .withColumn("straddles", F.col("first_decile") != F.col("last_decile"))
    )
    # at most `bands` rows, by construction
    located = banded.join(F.broadcast(band_table), "band")
    whole = located.where(~F.col("straddles")).select(
        "user_id", "spend", F.col("first_decile").cast("int").alias("decile")
    )
    edge_rows = located.where(F.col("straddles")).select("user_id", "spend", "offset", "n")
    ranked = global_positions(edge_rows, _spend_order())
    # positions inside the straddling subset run over its bands in order; shift each band to its offset
    skipped = edge_rows.groupBy("offset").agg(F.count(F.lit(1)).alias("size")).select(
        "offset", (F.col("offset") - (F.sum("size").over(Window.orderBy("offset")) - F.col("size"))).alias("shift")
    )
    exact = ranked.join(F.broadcast(skipped), "offset").select(
        "user_id",
        "spend",
        F.call_function("div", (F.col("position") + F.col("shift")) * DECILES, F.col("n")).cast("int").alias("decile"),
    )
    return whole.unionByName(exact)


# Reference SQL (DuckDB) for the spend queries: a direct global sort.
USER_TOTAL_SPEND_SQL = """
SELECT user_id, sum(CAST(price AS DECIMAL(38,2)))::DECIMAL(38,2) AS spend
FROM event_log
WHERE event_type = 'purchase' AND user_id IS NOT NULL AND price > 0 AND price - price = 0
GROUP BY user_id
"""
USER_SPEND_RANK_SQL = f"""
SELECT user_id, spend, row_number() OVER (ORDER BY spend DESC, user_id) AS spend_rank
FROM ({USER_TOTAL_SPEND_SQL})
"""
USER_SPEND_DECILE_SQL = f"""
SELECT user_id, spend, ((spend_rank - 1) * 10 // count(*) OVER ())::INTEGER AS decile
FROM ({USER_SPEND_RANK_SQL})
"""
CUSTOMERS_PER_DECILE_SQL = f"""
SELECT range::INTEGER AS decile, count(d.user_id)::BIGINT AS customers
FROM range(10) LEFT JOIN ({USER_SPEND_DECILE_SQL}) d ON d.decile = range
GROUP BY range
"""
DECILE_SQL = f"""
SELECT decile, printf('P%d-%d', decile * 10, decile * 10 + 10) AS label, customers
FROM ({CUSTOMERS_PER_DECILE_SQL})
WHERE (SELECT count(*) FROM ({USER_TOTAL_SPEND_SQL})) > 0
"""
