"""Linear classifiers over hashed character and word n-grams.

A text's features are the shares of its n-grams that fall into each hashed
cell, one block of cells per n-gram kind. Because a score is then a mean of
cell weights, texts are scored straight from their n-grams, without a feature
vector. Training takes a bounded number of rows, so its dense feature matrix
(rows x cells x 4 bytes) is bounded too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import Texts, text_slices, windows

# Shares are small numbers; this brings a block's features to the order of one.
FEATURE_SCALE = 30.0


@dataclass(frozen=True)
class NgramCells:
    """Which n-grams are used, and the number of cells (a power of two) for each kind."""

    byte_sizes: tuple[int, ...] = (3,)
    word_sizes: tuple[int, ...] = (1, 2)
    bits: int = 11

    @property
    def blocks(self) -> int:
        return len(self.byte_sizes) + len(self.word_sizes)

    @property
    def total(self) -> int:
        return self.blocks << self.bits

    def of(self, texts: Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per block: the cell of each n-gram, and each text's first and end n-gram."""
        out = []
        data, borders = texts.data.astype(np.uint32), texts.borders
        for size in self.byte_sizes:
            grams = np.zeros(max(0, len(data) - size + 1), dtype=np.uint32)
            for k in range(size):
                grams = grams * np.uint32(0x01000193) + data[k : k + len(grams)]
            cells = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)
            out.append((cells, *_ranges(borders, size, len(cells))))
        if self.word_sizes:
            starts, ends, words = texts.words()
            hashes = texts.hashes(starts, ends)
            for size in self.word_sizes:
                cells = windows(hashes, size) >> np.uint64(64 - self.bits)
                out.append((cells, *_ranges(words, size, len(cells))))
        return out

    def features(self, texts: Texts) -> np.ndarray:
        """One dense row of features per text."""
        rows = np.zeros((len(texts), self.blocks, 1 << self.bits), dtype=np.float32)
        for block, (cells, first, end) in enumerate(self.of(texts)):
            for i, (a, b) in enumerate(zip(first, end, strict=True)):
                if b > a:
                    rows[i, block] = np.bincount(cells[a:b], minlength=1 << self.bits) * (FEATURE_SCALE / (b - a))
        return rows.reshape(len(texts), self.total)

    def margins(self, texts: Texts, weights: np.ndarray) -> np.ndarray:
        """``features(texts) @ weights`` (cells x outputs), without the features."""
        out = np.zeros((len(texts), weights.shape[1]))
        for block, (cells, first, end) in enumerate(self.of(texts)):
            own = weights[block << self.bits : (block + 1) << self.bits]
            for k in range(weights.shape[1]):
                sums = np.zeros(len(cells) + 1)
                np.cumsum(own[:, k][cells], out=sums[1:])
                out[:, k] += (sums[end] - sums[first]) * (FEATURE_SCALE / np.maximum(end - first, 1))
        return out


def _ranges(borders: np.ndarray, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's first and end n-gram; n-grams that cross a border belong to none."""
    first = np.minimum(borders[:-1], count)
    return first, np.maximum(first, np.minimum(borders[1:] - size + 1, count))


def training_matrix(texts: DataFrame, target: str, cells: NgramCells) -> tuple[np.ndarray, list]:
    """Features and targets of the rows of ``texts`` (text, target), which must be few.

    Only filled cells are sent, and the driver holds the full matrix once.
    """

    def filled(column: pa.Array) -> pa.Array:
        rows = []
        for _, texts in text_slices(column):
            for row in cells.features(texts):
                places = np.flatnonzero(row)
                rows.append(places.astype(np.int32).tobytes() + row[places].tobytes())
        return pa.array(rows, pa.binary())

    encode = F.arrow_udf(filled, "binary")
    rows = texts.select(encode("text").alias("filled"), F.col(target).alias("target")).toArrow()
    matrix = np.zeros((rows.num_rows, cells.total), dtype=np.float32)
    for row, own in zip(matrix, rows["filled"], strict=True):
        places, features = np.frombuffer(own.as_py(), dtype=np.int32).reshape(2, -1)
        row[places] = features.view(np.float32)
    return matrix, rows["target"].to_pylist()


def training_shares(texts: DataFrame, target: str, cells: NgramCells) -> tuple[list[tuple[np.ndarray, np.ndarray]], list]:
    """As ``training_matrix`` for one kind of n-gram, with only the filled cells of each row and their features."""

    def filled(column: pa.Array) -> pa.Array:
        rows = []
        for _, texts in text_slices(column):
            ((own, first, end),) = cells.of(texts)
            for a, b in zip(first, end, strict=True):
                places, counts = np.unique(own[a:b], return_counts=True)
                features = counts * (FEATURE_SCALE / max(1, b - a))
                rows.append(places.astype(np.int32).tobytes() + features.astype(np.float32).tobytes())
        return pa.array(rows, pa.binary())

    encode = F.arrow_udf(filled, "binary")
    rows = texts.select(encode("text").alias("filled"), F.col(target).alias("target")).toArrow()
    halves = [(x.as_py(), len(x.as_py()) // 2) for x in rows["filled"]]
    shares = [(np.frombuffer(x[:k], dtype=np.int32), np.frombuffer(x[k:], dtype=np.float32)) for x, k in halves]
    return shares, rows["target"].to_pylist()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(
    x: np.ndarray,
    y: np.ndarray,
    penalty: float = 1e-4,
    steps: int = 200,
    rate: float = 0.05,
    shares: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (cells x outputs) and biases of one logistic regression per column of y.

    Full-batch gradient steps with per-weight step sizes (Adam). ``shares``
    weighs the rows, which count equally otherwise.
    """
    shares = np.full((len(x), 1), 1 / max(1, len(x))) if shares is None else shares.reshape(-1, 1)
    weights = np.zeros((x.shape[1] + 1, y.shape[1]), dtype=np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    gradient = np.empty_like(weights)
    for step in range(1, steps + 1):
        error = (sigmoid(x @ weights[:-1] + weights[-1]) - y) * shares
        error = error.astype(np.float32)
        gradient[:-1] = x.T @ error + penalty * weights[:-1]
        gradient[-1] = error.sum(axis=0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1].astype(np.float64), weights[-1].astype(np.float64)


