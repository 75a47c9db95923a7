"""Intermediate tables, and joins that move few documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import scratch_path

# Keys of 8 bytes: a broadcast of 16 MB at most.
BROADCAST_KEYS = 2_000_000


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written as Parquet below the shared checkpoint folder and read again."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def matching(documents: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The inner join on ``key``, unique in ``table``, which should be stored.

    If ``table`` has few keys they are broadcast first, so that only documents
    with a match are shuffled.
    """
    if table.count() <= BROADCAST_KEYS:
        documents = documents.join(F.broadcast(table.select(key)), key, "left_semi")
    return documents.join(table, key)


def with_matching(documents: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """As ``matching``, with the documents that have no match, whose new columns are null."""
    if table.count() > BROADCAST_KEYS:
        return documents.join(table, key, "left")
    others = documents.join(F.broadcast(table.select(key)), key, "left_anti")
    return matching(documents, table, key).unionByName(others, allowMissingColumns=True)


def without_matching(documents: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The documents that ``matching`` leaves out, with their own columns."""
    keys = table.select(key)
    return documents.join(F.broadcast(keys) if table.count() <= BROADCAST_KEYS else keys, key, "left_anti")
