"""Secrets in texts: patterns, completed by a small convolutional network over characters.

The patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Every other run of key-like characters with a digit is a
candidate. The network reads it with its surroundings, character by character,
and says how much it resembles the findings of the patterns; half of its
training examples are put in the surroundings of others, so that it also learns
what a secret looks like without a telling word before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.linear_models import sigmoid
from vitrine.llm.text_arrays import struct_udf, with_fields

KINDS = ["assign", "access", "hex"]
# What the network adds.
OTHER = "other"
# Labelled findings, and candidates without a finding, that the network is fitted on.
MOST_EXAMPLES = 3000
LEAST_RECALL = 0.98
SURROUNDINGS = 24

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+")
_SHORTEST = 8

Span = tuple[int, int, int]

# Codes of characters: ASCII as it is, all others 127; a candidate's own characters follow from _INSIDE on.
_INSIDE = 128
_CODES = 2 * _INSIDE
_REACH, _FILTERS = 6, 24
_SLICE = 1 << 16


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all pattern matches, in order; kinds are places in ``KINDS``."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, found: list[Span]) -> Iterator[tuple[int, int, bool]]:
    """``(start, end, known)`` of all candidates; known ones overlap a pattern's match."""
    k = 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start < _SHORTEST:
            continue
        while k < len(found) and found[k][2] <= start:
            k += 1
        yield start, end, k < len(found) and found[k][0] < end


def encoded(text: str, start: int, end: int) -> bytes:
    """The codes of a candidate and ``SURROUNDINGS`` characters on both sides, blanks beyond the text."""
    before, after = text[max(0, start - SURROUNDINGS) : start], text[end : end + SURROUNDINGS]
    around = f"{before:>{SURROUNDINGS}}{text[start:end]}{after:<{SURROUNDINGS}}"
    codes = np.minimum(np.frombuffer(around.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), _INSIDE - 1)
    codes[SURROUNDINGS : len(codes) - SURROUNDINGS] += _INSIDE
    return codes.astype(np.uint8).tobytes()


@dataclass(frozen=True)
class SecretNetwork:
    """One convolution, the maximum of each filter over all places, and a hidden layer.

    ``table`` has a row of filter weights for each place in reach and character
    code; ``slope`` and ``offset`` turn the output into a calibrated probability.
    """

    table: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    def pooled(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each candidate's maxima, and where they are. ``codes`` joins all candidates, ``starts`` their places.

        Long candidates are read in slices, so memory does not grow with them.
        """
        places = len(codes) - _REACH + 1
        best = np.full((len(starts), _FILTERS), -np.inf, dtype=np.float32)
        at = np.zeros((len(starts), _FILTERS), dtype=np.int64)
        # A filter never reaches into the next candidate.
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(codes)]))
        own = owner[:places] == owner[_REACH - 1 :]
        for low in range(0, places, _SLICE):
            high = min(places, low + _SLICE)
            out = sum(self.table[k][codes[low + k : high + k]] for k in range(_REACH)) + self.bias
            out[~own[low:high]] = -np.inf
            first = np.flatnonzero(np.diff(owner[low:high], prepend=-1))
            segment = owner[low:high][first]
            top = np.maximum.reduceat(out, first, axis=0)
            better = top > best[segment]
            rows, filters = np.nonzero(out == np.repeat(top, np.diff([*first, high - low]), axis=0))
            peak = np.zeros_like(at[segment])
            peak[np.searchsorted(first, rows, side="right") - 1, filters] = rows + low
            best[segment] = np.where(better, top, best[segment])
            at[segment] = np.where(better, peak, at[segment])
        return best, at

    def margins(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.pooled(codes, starts)[0], 0)
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0) @ self.output[:-1] + self.output[-1]

    def probabilities(self, rows: list[bytes]) -> np.ndarray:
        """The calibrated probability of each encoded candidate."""
        if not rows:
            return np.zeros(0)
        codes, starts = _joined(rows)
        return sigmoid(self.slope * self.margins(codes, starts) + self.offset)


def _joined(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows), dtype=np.uint8), np.cumsum([0, *map(len, rows[:-1])])


def _moved(row: bytes, other: bytes) -> bytes:
    """A candidate in the surroundings of another one."""
    return other[:SURROUNDINGS] + row[SURROUNDINGS:-SURROUNDINGS] + other[-SURROUNDINGS:]


def _fit(rows: list[bytes], labels: np.ndarray, epochs: int = 12, size: int = 128, rate: float = 0.01) -> SecretNetwork:
    """Stochastic gradient steps with per-weight step sizes (Adam), the same in every run."""
    rng = np.random.default_rng(0)
    shapes = [(_REACH, _CODES, _FILTERS), (_FILTERS,), (_FILTERS, 16), (16,), (17,)]
    scales = [0.1, 0.0, 0.3, 0.0, 0.3]
    weights = [(rng.standard_normal(s) * scale).astype(np.float32) for s, scale in zip(shapes, scales, strict=True)]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    share = np.where(labels, 0.5 / max(1, labels.sum()), 0.5 / max(1, (~labels).sum())) * len(labels)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for low in range(0, len(order), size):
            chosen = order[low : low + size]
            codes, starts = _joined([rows[i] for i in chosen])
            net = SecretNetwork(*weights)
            best, at = net.pooled(codes, starts)
            pooled = np.maximum(best, 0)
            inner = np.maximum(pooled @ net.hidden + net.hidden_bias, 0)
            error = (sigmoid(inner @ net.output[:-1] + net.output[-1]) - labels[chosen]) * share[chosen] / len(chosen)
            to_inner = np.outer(error, net.output[:-1]) * (inner > 0)
            to_best = (to_inner @ net.hidden.T) * (best > 0)
            table = np.zeros_like(net.table)
            filters = np.broadcast_to(np.arange(_FILTERS), at.shape)
            for k in range(_REACH):
                np.add.at(table[k], (codes[at + k], filters), to_best)
            output = np.append(inner.T @ error, error.sum())
            gradients = [table, to_best.sum(0), pooled.T @ to_inner, to_inner.sum(0), output]
            step += 1
            for w, m, s, g in zip(weights, mean, square, gradients, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return SecretNetwork(*weights)


def _calibrated(net: SecretNetwork, rows: list[bytes], labels: np.ndarray, least_recall: float) -> SecretNetwork:
    """The network with a logistic curve through held-out outputs, and a threshold that finds ``least_recall`` of them.

    Of all such thresholds it is one with the fewest held-out candidates that
    are no findings, half-way down to the next of these.
    """
    margins = net.margins(*_joined(rows))
    spread = float(margins.std()) or 1.0
    slope, offset = 1.0 / spread, 0.0
    for _ in range(500):
        error = sigmoid(slope * margins + offset) - labels
        slope -= 0.5 * (error * margins).mean() / spread**2
        offset -= 0.5 * error.mean()
    found, others = (np.sort(sigmoid(slope * margins[side] + offset)) for side in (labels, ~labels))
    highest = found[int((1 - least_recall) * len(found))]
    threshold = (highest + max(others[others < highest], default=0.0)) / 2
    return replace(net, slope=float(slope), offset=float(offset), threshold=float(max(threshold, 0.5)))


def _examples(column: pa.Array) -> pa.Array:
    """The encoded candidates of each text, with a last byte that says whether a pattern knows them."""
    out = []
    for text in (x.as_py() or "" for x in column):
        found = pattern_spans(text)
        out.append([encoded(text, a, b) + bytes([known]) for a, b, known in candidates(text, found) if b - a <= 200])
    return pa.array(out, pa.list_(pa.binary()))


def train_secret_network(
    documents: DataFrame, most_examples: int = MOST_EXAMPLES, least_recall: float = LEAST_RECALL
) -> SecretNetwork | None:
    """Fit on findings of the patterns against other candidates, at most ``most_examples`` of each.

    The examples are different ones, drawn by hash from all texts; candidates
    of over 200 characters are not trained on. A quarter is held out: it
    calibrates the output and sets the threshold, which finds ``least_recall``
    of the held-out findings but is no less than a half. None if
    there are fewer than 20 findings or other candidates to learn from.
    """
    read = F.arrow_udf(_examples, "array<binary>")
    rows = documents.select(F.explode(read("text")).alias("row")).distinct()
    rows = rows.withColumn("known", F.substring("row", -1, 1) == F.lit(b"\x01"))
    drawn = [rows.where(side).orderBy(F.xxhash64("row"), "row").limit(most_examples) for side in ("known", "not known")]
    known, others = ([bytes(r["row"])[:-1] for r in side.select("row").collect()] for side in drawn)
    if min(len(known), len(others)) < 20:
        return None
    rows = known + others
    labels = np.arange(len(rows)) < len(known)
    held = np.arange(len(rows)) % 4 == 0
    # In their own surroundings, and in those of any other example.
    others = [rows[i] for i in np.random.default_rng(1).permutation(len(rows))]
    examples = zip(rows, others, labels, held, strict=True)
    pairs = [(r, label, h) for row, other, label, h in examples for r in (row, _moved(row, other))]

    def part(of_held: bool) -> tuple[list[bytes], np.ndarray]:
        chosen = [(r, label) for r, label, h in pairs if h == of_held]
        return [r for r, _ in chosen], np.array([label for _, label in chosen])

    return _calibrated(_fit(*part(False)), *part(True), least_recall)


def find_secrets(documents: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """``documents`` with ``pattern_spans`` and ``added_spans`` of secrets in ``text``.

    Both are arrays of (start, end, kind) in code points, end exclusive. Kinds
    of patterns are those of ``KINDS``. Added spans, of kind ``other``, are
    candidates that no pattern matched and that the network, if there is one,
    gives its threshold or more. A null text has none. Columns of these names
    in ``documents`` are replaced.
    """
    names = ["pattern_spans", "added_spans"]
    spans = "array<struct<start:int,end:int,kind:string>>"
    find = struct_udf(_finder(network), f"struct<pattern_spans:{spans},added_spans:{spans}>")
    return with_fields(documents, find("text"), names)


def _finder(network: SecretNetwork | None) -> Callable[[pa.Array], pa.Array]:
    def find(column: pa.Array) -> pa.Array:
        found, added = [], []
        waiting: list[tuple[int, int, int, bytes]] = []

        def judge() -> None:
            for (row, start, end, _), p in zip(waiting, network.probabilities([w[3] for w in waiting]), strict=True):
                if p >= network.threshold:
                    added[row].append({"start": start, "end": end, "kind": OTHER})
            waiting.clear()

        for i, text in enumerate(x.as_py() or "" for x in column):
            own = pattern_spans(text)
            found.append([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in own])
            added.append([])
            if network is None:
                continue
            size = 0
            for start, end, known in candidates(text, own):
                if not known:
                    waiting.append((i, start, end, encoded(text, start, end)))
                    size += end - start
                if size > _SLICE or len(waiting) > 1000:
                    judge()
                    size = 0
        if waiting:
            judge()
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(added, kind)], names=["pattern_spans", "added_spans"])

    return find
