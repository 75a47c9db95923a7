"""Benchmark items hidden in training documents, found by MinHash containment.

A test item is short and a document may be long, so their similarity is tiny
even if the document holds the whole item. Items are therefore partitioned by
size, and for each partition documents are read in overlapping blocks about
twice that size; an item and the block around its copy are similar enough for
their MinHash values to meet. Every candidate is then verified: the share of
the item's word shingles that the whole document has is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Texts, mix, text_slices, windows

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
HASHES = 64
# Items are searched for in passes of so many, which bounds what a task holds of them.
ITEMS_PER_PASS = 20_000

_MULTIPLIERS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MATCHES = "array<struct<item_id:long,containment:double>>"
_TABLE_BITS = 16


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, A-Z in lower case, and the borders between the texts' shingles."""
    texts = texts.lower()
    starts, ends, words = texts.words()
    hashes = texts.hashes(starts, ends)
    parts = [windows(hashes[a:b], SHINGLE_WORDS) for a, b in zip(words[:-1], words[1:], strict=True)]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values (a row per hash function) of the runs that begin at ``starts``."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * m, starts) for m in _MULTIPLIERS])


class ItemIndex:
    """The MinHash values of some items, by size partition."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.shingles, self.ids = [], []
        for row, part in text_slices(pa.array(texts, pa.string())):
            hashes, borders = _shingles(part)
            for k in range(len(part)):
                own = np.unique(hashes[borders[k] : borders[k + 1]])
                if len(own):
                    self.shingles.append(own)
                    self.ids.append(ids[row + k])
        sizes = [max(0, int(len(x) - 1).bit_length()) for x in self.shingles]
        # For a partition of items of up to 2^p shingles: the items, their values, and by the
        # values' low bits whether any item has such a value.
        self.partitions = {}
        for p in sorted(set(sizes)):
            items = np.flatnonzero(np.array(sizes) == p)
            values = np.concatenate([_minima(self.shingles[i], np.array([0])) for i in items], axis=1)
            table = np.zeros((HASHES, 1 << _TABLE_BITS), dtype=bool)
            table[np.arange(HASHES)[:, None], values & 0xFFFF] = True
            order = np.argsort(values, axis=1)
            self.partitions[p] = (items[order], np.take_along_axis(values, order, axis=1), table)

    def candidates(self, shingles: np.ndarray, borders: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and an item that share a MinHash value in some block."""
        found: set[tuple[int, int]] = set()
        if not self.partitions or not len(shingles):
            return found
        cell = min(self.partitions)
        counts = np.diff(borders)
        cells = -(-counts // (1 << cell))
        text = np.repeat(np.arange(len(counts)), cells)
        place = np.arange(len(text)) - np.repeat(np.cumsum(cells) - cells, cells)
        minima = _minima(shingles, borders[text] + (place << cell))
        for p, (items, values, table) in self.partitions.items():
            starts = np.flatnonzero(place % (1 << (p - cell)) == 0)
            blocks, owner = np.minimum.reduceat(minima, starts, axis=1), text[starts]
            # A block is two neighbouring runs of a text, so every stretch of 2^p shingles lies in one.
            both = np.flatnonzero(owner[1:] == owner[:-1])
            blocks[:, both] = np.minimum(blocks[:, both], blocks[:, both + 1])
            for k in range(HASHES):
                hits = np.flatnonzero(table[k][blocks[k] & 0xFFFF])
                low = np.searchsorted(values[k], blocks[k][hits], side="left")
                high = np.searchsorted(values[k], blocks[k][hits], side="right")
                for j in np.flatnonzero(high > low):
                    found.update((int(owner[hits[j]]), int(i)) for i in items[k][low[j] : high[j]])
        return found

    def matches(self, column: pa.Array, least: float) -> pa.Array:
        """For each text the items of which it has at least the given share of shingles."""
        out: list[list[dict]] = []
        for _, texts in text_slices(column):
            shingles, borders = _shingles(texts)
            own: list[list[dict]] = [[] for _ in range(len(texts))]
            for text, item in sorted(self.candidates(shingles, borders)):
                wanted = self.shingles[item]
                share = float(np.isin(wanted, shingles[borders[text] : borders[text + 1]]).mean())
                if share >= least:
                    own[text].append({"item_id": self.ids[item], "containment": share})
            out += own
        return pa.array(
            out, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        )


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items of ``benchmark`` (item_id, text) in passes of about ``ITEMS_PER_PASS``."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def _with_matches(documents: DataFrame, index: ItemIndex, least: float) -> DataFrame:
    search = F.arrow_udf(lambda column: index.matches(column, least), _MATCHES).asNondeterministic()
    return documents.withColumn("_matches", search("text"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each benchmark item that a document holds.

    A document holds an item if it has at least the share ``least`` of the
    item's different five-word shingles, A-Z in lower case. Items under five
    words have no shingle and are never found, nor are null texts. Repeated
    rows of either table give repeated results.
    """
    rows = documents.select("doc_id", "text")
    found = [
        _with_matches(rows, index, least).select("doc_id", F.inline("_matches")) for index in _indexes(benchmark)
    ]
    empty = rows.select("doc_id", F.inline(F.lit(None).cast(_MATCHES)))
    return reduce(DataFrame.unionAll, found) if found else empty


def without_benchmark(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """``documents`` without those that hold a benchmark item, as ``benchmark_matches`` finds them."""
    for index in _indexes(benchmark):
        documents = _with_matches(documents, index, least).where(F.size("_matches") == 0).drop("_matches")
    return documents
