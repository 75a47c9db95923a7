"""Words, lines and n-grams of many texts at once, as numpy arrays.

Texts are handled as their UTF-8 bytes. Hashes have 64 bits; equal byte
strings have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18
BLOCK_BYTES = 256

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below n; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


class Texts:
    """Consecutive texts: their bytes in one array, with the borders between them."""

    def __init__(self, data: np.ndarray, borders: np.ndarray):
        self.data = data
        self.borders = borders

    def __len__(self) -> int:
        return len(self.borders) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.borders)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the borders between the texts' words.

        A word is a longest run of bytes other than space and 0x09 to 0x0D.
        """
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~_WHITE[self.data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = self.borders[(self.borders > 0) & (self.borders < n)]
        first[cuts] = inside[cuts + 1]
        last[cuts - 1] = inside[cuts]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.borders)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all newline-separated lines, and the borders between texts."""
        breaks = np.flatnonzero(self.data == 10)
        # An empty text still has one, empty, line.
        starts = np.concatenate([self.borders[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(self)), np.searchsorted(self.borders, breaks, side="right") - 1])
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        borders = np.searchsorted(text, np.arange(len(self) + 1))
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        ends[borders[1:] - 1] = self.borders[1:]
        return starts, ends, borders

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span.

        Spans are hashed in blocks of ``BLOCK_BYTES``, mixed before they are
        added up: the plain hash of longer spans has collisions that a text can
        be built for.
        """
        plain = prefix_hashes(self.data)
        out = plain(starts, np.minimum(ends, starts + BLOCK_BYTES))
        long = np.flatnonzero(ends - starts > BLOCK_BYTES)
        if len(long):
            counts = -(-(ends[long] - starts[long]) // BLOCK_BYTES)
            first = np.cumsum(counts) - counts
            place = np.arange(counts.sum()) - np.repeat(first, counts)
            begin = np.repeat(starts[long], counts) + place * BLOCK_BYTES
            blocks = plain(begin, np.minimum(begin + BLOCK_BYTES, np.repeat(ends[long], counts)))
            out[long] = mix(np.add.reduceat(mix(blocks + place.astype(np.uint64) * np.uint64(_BASE)), first))
        return out


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of spans of ``data`` in constant time each.

    Different spans of over 512 bytes can be built that have equal hashes.
    """
    n = len(data) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n)[: n - 1], out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), n)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = mix(total + np.uint64((k + 1) * _BASE & _MASK)) + hashes[k : k + n]
    return mix(total)


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    ranked = values[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(values), dtype=bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """The column's texts (null: empty) in slices of about ``most`` bytes.

    Yields the first row's number with each slice. A slice has one text at
    least, so memory is bounded by the longest text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def with_fields(df: DataFrame, computed: Column, fields: list[str]) -> DataFrame:
    """``df`` with the named fields of a struct as columns, in place of any of the same name.

    The struct is computed once per row, whatever is later selected or filtered.
    """
    kept = [c for c in df.columns if c.lower() not in {f.lower() for f in fields}]
    name = "_computed"
    while name in df.columns:
        name += "_"
    wide = df.withColumn(name, computed)
    return wide.select(*[F.col(f"`{c}`") for c in kept], *[F.col(name)[f].alias(f) for f in fields])


def struct_udf(function: Callable[[pa.Array], pa.Array], kind: str) -> Callable[..., Column]:
    """An Arrow function for ``with_fields``, kept from being evaluated more than once per row."""
    return F.arrow_udf(function, kind).asNondeterministic()
