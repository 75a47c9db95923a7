"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import ensure_reliable_checkpoints

# A graph with no more edges than this is finished in one task instead of further rounds.
LAST_EDGES = 20_000
JUMPS = 3


def lowest_roots(pairs: list[tuple[int, int]]) -> dict[int, int]:
    """Each node of the pairs with the smallest node that it is connected with."""
    root: dict[int, int] = {}

    def find(i: int) -> int:
        while root.setdefault(i, i) != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in list(root)}


def _finish(table: pa.Table) -> pa.Table:
    roots = lowest_roots(list(zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True)))
    return pa.table({"a": pa.array(roots.keys(), pa.int64()), "into": pa.array(roots.values(), pa.int64())})


def connected_components(edges: DataFrame, last_edges: int = LAST_EDGES) -> DataFrame:
    """``(node, component)`` for each node of ``edges`` (a, b); a component is named by its smallest node.

    In every round each node merges into its smallest neighbour, or a node
    some steps further down that way, and the edges between the merged nodes
    are the next round's graph, which is smaller. Once it has at most ``last_edges`` edges, one task finishes it.
    Edges from a node to itself are ignored. Only counts reach the driver.
    """
    ensure_reliable_checkpoints(edges.sparkSession)
    left = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    found = None
    while True:
        count = left.count()
        if count <= last_edges:
            merged = left.groupBy().applyInArrow(_finish, "a long, into long")
        else:
            both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
            merged = both.groupBy("a").agg(F.least("a", F.min("b")).alias("into"))
            # Twice as far down the chain of smallest neighbours each time.
            for _ in range(JUMPS):
                merged = merged.checkpoint()
                further = merged.toDF("into", "further")
                merged = merged.join(further, "into").select("a", F.col("further").alias("into"))
            merged = merged.checkpoint()
        if found is None:
            found = merged.select(F.col("a").alias("node"), F.col("into").alias("component"))
        else:
            found = found.join(merged, found["component"] == merged["a"], "left").select(
                "node", F.coalesce("into", "component").alias("component")
            )
        found = found.checkpoint()
        if count <= last_edges:
            return found
        ends = merged.withColumnsRenamed({"a": "b", "into": "b_into"})
        left = (
            left.join(merged, "a")
            .join(ends, "b")
            .where("into <> b_into")
            .select(F.least("into", "b_into").alias("a"), F.greatest("into", "b_into").alias("b"))
            .distinct()
            .checkpoint()
        )
