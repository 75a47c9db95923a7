"""Shards cut from a Hilbert curve through several metadata dimensions.

Rows near each other on the curve are near in every dimension, so each shard
(and each file within it) covers a small box, and file statistics on any of
the dimensions let a reader skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.spend import global_positions

DEFAULT_BITS = 8


def _curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine over the cells of one level.

    A state is an (entry corner, direction) pair, numbered entry * dimensions +
    direction; a cell holds one bit of every dimension. Returns, for each state
    and cell, the cell's place on the curve and the state below it.
    """
    n, mask = dimensions, (1 << dimensions) - 1

    def turned(x: int, k: int) -> int:
        k %= n
        return ((x >> k) | (x << (n - k))) & mask

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    place_of = {gray(i): i for i in range(1 << n)}
    places, following = [], []
    for entry in range(1 << n):
        for direction in range(n):
            for cell in range(1 << n):
                place = place_of[turned(cell ^ entry, direction + 1)]
                corner = 0 if place == 0 else gray((place - 1) & ~1)
                # How many low bits of the place (or the one before it) are set: the axis it leaves by.
                low = 0 if place == 0 else (place if place & 1 else place - 1)
                axis = 0
                while low >> axis & 1:
                    axis += 1
                below = entry ^ turned(corner, n - (direction + 1) % n)
                places.append(place)
                following.append(below * n + (direction + axis % n + 1) % n)
    return places, following


def hilbert_index(coordinates: list[Column], bits: int = DEFAULT_BITS) -> Column:
    """Place on the Hilbert curve of a point with ``bits`` bits in each coordinate."""
    places, following = _curve_steps(len(coordinates))
    place_table = F.array(*[F.lit(x) for x in places])
    state_table = F.array(*[F.lit(x) for x in following])
    cells = 1 << len(coordinates)

    def deeper(walk: Column, level: Column) -> Column:
        cell = F.lit(0)
        for value in coordinates:
            bit = F.call_function("shiftright", value.cast("int"), level).bitwiseAND(F.lit(1))
            cell = cell * 2 + bit
        at = walk["state"] * cells + cell + 1
        return F.struct(
            (walk["index"] * cells + F.element_at(place_table, at)).alias("index"),
            F.element_at(state_table, at).alias("state"),
        )

    levels = F.sequence(F.lit(bits - 1), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(levels, start, deeper, lambda walk: walk["index"])


def named_cell(value: Column, bits: int = DEFAULT_BITS) -> Column:
    """A coordinate for a name: equal names share a cell; null is cell 0."""
    return F.when(value.isNull(), 0).otherwise(F.pmod(F.xxhash64(value), F.lit((1 << bits) - 1)) + 1).cast("int")


def size_cell(value: Column, bits: int = DEFAULT_BITS) -> Column:
    """A coordinate for a size on a logarithmic scale, 1/8 of a doubling a cell; null is cell 0."""
    steps = F.floor(F.log2(F.greatest(value, F.lit(0)) + 1) * 8)
    return F.coalesce(F.least(steps, F.lit((1 << bits) - 1)), F.lit(0)).cast("int")


def hilbert_shards(
    rows: DataFrame, coordinates: list[Column], shards: int, key: str, bits: int = DEFAULT_BITS
) -> DataFrame:
    """``rows`` with ``curve_index``, ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in a shard).

    Runs of equal length are cut from the curve order, so shard sizes differ
    by one row at most. Rows at one point of the curve are ordered by ``key``,
    which also splits a crowded point over tasks; rows equal in both are
    interchangeable. Columns named like a result column are replaced.
    """
    results = {"curve_index", "shard", "slot", "position", "ordered_rows"}
    rows = rows.withColumn("_curve", hilbert_index(coordinates, bits))
    rows = rows.drop(*[c for c in rows.columns if c.lower() in results]).withColumnRenamed("_curve", "curve_index")
    placed = global_positions(rows, [F.col("curve_index").asc(), F.col(key).asc()])
    shard = F.call_function("div", F.col("position") * shards, F.col("ordered_rows"))
    # The first position p with p * shards >= shard * rows.
    first = F.call_function("div", shard * F.col("ordered_rows") + (shards - 1), F.lit(shards))
    return placed.select(
        *[c for c in placed.columns if c not in {"position", "ordered_rows"}],
        shard.cast("int").alias("shard"),
        (F.col("position") - first).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as files of its own, rows in slot order, one folder per shard."""
    ranges = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranges.write.partitionBy("shard").parquet(path)
