"""Quality verdicts: fixed text rules, then two trained n-gram classifiers.

The first is a logistic regression over hashed word and character n-grams,
trained on documents labelled good (1) or poor (0). The second finds toxic
texts. A few words among many make a text toxic, so it has finer cells and
uses only those that stand out in texts labelled toxic. Scores are calibrated
on labelled rows held back from training, so that thresholds are probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.linear_models import NgramCells, fit_logistic, sigmoid, training_matrix, training_shares
from vitrine.llm.text_arrays import Texts, repeated, struct_udf, text_slices, windows, with_fields

TRAINING_ROWS = 3000
# Documents less likely than this to be good are rejected.
LEAST_PROBABILITY = 0.5
# Documents at least this likely to be toxic are rejected.
TOXIC_PROBABILITY = 0.5
TOXIC_CELLS = NgramCells(byte_sizes=(), word_sizes=(1,), bits=18)
# Cells stand out from this many standard deviations; at most so many are used.
STANDS_OUT = 3.0
MOST_TOXIC_CELLS = 4096

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "quality": pa.float64(),
    "kept": pa.bool_(),
    "toxicity": pa.float64(),
}
_KIND = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "base_failed:boolean,quality:double,kept:boolean,toxicity:double>"
)


@dataclass(frozen=True)
class CalibratedClassifier:
    """Cell weights, and the calibrated probability ``sigmoid(slope * margin + offset)``."""

    cells: NgramCells
    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.cells.margins(texts, self.weights)[:, 0] + self.offset)


@dataclass(frozen=True)
class QualityModel:
    """The probabilities of a good text and of a toxic one."""

    good: CalibratedClassifier
    toxic: CalibratedClassifier


def _labelled(documents: DataFrame, labels: DataFrame, label: str, worst: Column, most_rows: int) -> DataFrame:
    """Texts with their ``label``, the ``worst`` if there are several."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(worst.alias(label))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    return (
        documents.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id", "text"))
        .limit(most_rows)
    )


def _constant(cells: NgramCells, certain: bool) -> CalibratedClassifier:
    return CalibratedClassifier(cells, np.zeros((cells.total, 1)), 0.0, 30.0 if certain else -30.0)


def _calibrating(y: np.ndarray) -> np.ndarray:
    """Every fourth row, or none if one of the two parts would hold one label only."""
    calibrates = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[calibrates])) < 2 or len(np.unique(y[~calibrates])) < 2:
        calibrates[:] = False
    return calibrates


def _calibrated(cells: NgramCells, weights: np.ndarray, margins: np.ndarray, y: np.ndarray) -> CalibratedClassifier:
    # The margins are standardised first, which makes the two-weight fit quick.
    centre, spread = margins.mean(), margins.std() + 1e-9
    slope, offset = fit_logistic((margins - centre) / spread, y, penalty=1e-3, steps=400)
    slope = slope[0, 0] / spread
    return CalibratedClassifier(cells, weights, float(slope), float(offset[0] - slope * centre))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, cells: NgramCells | None = None, most_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Fit on ``documents`` (doc_id, text) with ``labels`` (doc_id, quality, and toxic if there is such a column).

    At most ``most_rows`` labelled documents are used, chosen by a hash of
    their id; every fourth of them only calibrates. Rows without an id, text
    or label are left out. If the rows hold one label only, or none, every
    document gets that label's probability (good and not toxic without any row).
    """
    cells = cells or NgramCells()
    toxic = _train_toxicity(documents, labels, most_rows)
    x, target = training_matrix(_labelled(documents, labels, "quality", F.min("quality"), most_rows), "quality", cells)
    y = np.array(target, dtype=np.float64).reshape(-1, 1)
    if len(np.unique(y)) < 2:
        return QualityModel(_constant(cells, not len(y) or y.mean() > 0), toxic)
    calibrates = _calibrating(y)
    weights, _ = fit_logistic(x[~calibrates], y[~calibrates])
    held = calibrates if calibrates.any() else ~calibrates
    return QualityModel(_calibrated(cells, weights, (x[held] @ weights).reshape(-1, 1), y[held]), toxic)


def _train_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int) -> CalibratedClassifier:
    cells = TOXIC_CELLS
    if "toxic" not in labels.columns:
        return _constant(cells, False)
    shares, target = training_shares(_labelled(documents, labels, "toxic", F.max("toxic"), most_rows), "toxic", cells)
    y = np.array(target, dtype=np.float64).reshape(-1, 1)
    if len(np.unique(y)) < 2:
        return _constant(cells, len(y) > 0 and y.mean() > 0)
    calibrates = _calibrating(y)
    texts, toxic = np.zeros(cells.total), np.zeros(cells.total)
    for (own, _), label, held in zip(shares, y[:, 0], calibrates, strict=True):
        if not held:
            texts[own] += 1
            toxic[own] += label
    rate = y[~calibrates].mean()
    # The added variance keeps out words of very few texts.
    apart = np.abs(toxic - rate * texts) / np.sqrt(rate * (1 - rate) * texts + 4)
    chosen = np.argsort(-apart, kind="stable")[:MOST_TOXIC_CELLS]
    chosen = chosen[apart[chosen] >= STANDS_OUT]
    column = np.full(cells.total, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(y), len(chosen)), dtype=np.float32)
    for row, (own, features) in zip(x, shares, strict=True):
        used = column[own] >= 0
        row[column[own[used]]] = features[used]
    weights = np.zeros((cells.total, 1))
    weights[chosen], _ = fit_logistic(x[~calibrates], y[~calibrates])
    held = calibrates if calibrates.any() else ~calibrates
    return _calibrated(cells, weights, x[held] @ weights[chosen], y[held])


def _base_counts(texts: Texts) -> np.ndarray:
    """A row per text: words, their characters, symbols, repeated lines and repeated words."""
    starts, ends, words = texts.words()
    hashes = texts.hashes(starts, ends)
    line_starts, line_ends, lines = texts.lines()
    filled = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_hashes = texts.hashes(line_starts, line_ends)
    # Code points: bytes that do not continue a character.
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[texts.data])])
    word_chars = np.concatenate([[0], np.cumsum(chars[ends] - chars[starts])])
    out = np.zeros((len(texts), 5), dtype=np.int64)
    out[:, 0] = np.diff(words)
    out[:, 1] = word_chars[words[1:]] - word_chars[words[:-1]]
    out[:, 2] = symbols[texts.borders[1:]] - symbols[texts.borders[:-1]]
    for i in range(len(texts)):
        own = line_hashes[lines[i] : lines[i + 1]][filled[lines[i] : lines[i + 1]]]
        if len(own) > 1:
            out[i, 3] = len(own) - len(np.unique(own))
        again = repeated(windows(hashes[words[i] : words[i + 1]], 3))
        if again.any():
            covered = np.zeros(len(again) + 2, dtype=bool)
            for k in range(3):
                covered[k : k + len(again)] |= again
            out[i, 4] = covered.sum()
    return out


def judge_quality(
    documents: DataFrame, model: QualityModel, least_probability: float = LEAST_PROBABILITY
) -> DataFrame:
    """``documents`` with word, symbol and repetition counts and a verdict on each text.

    ``base_failed`` marks texts under 50 words, or with over half their words
    in three-word windows that occur again in the text. ``kept`` is false for
    these and for texts whose ``toxicity``, the probability of a toxic text,
    reaches ``TOXIC_PROBABILITY``. Else it says whether ``quality``, the
    probability of a good text, reaches ``least_probability``. A null text
    counts as empty. Columns of ``documents`` with the name of a result column
    are replaced.
    """

    def judge(column: pa.Array) -> pa.Array:
        counts, quality, toxicity = [np.zeros((0, 5), dtype=np.int64)], [np.zeros(0)], [np.zeros(0)]
        for _, texts in text_slices(column):
            counts.append(_base_counts(texts))
            quality.append(model.good.probabilities(texts))
            toxicity.append(model.toxic.probabilities(texts))
        table, quality, toxicity = np.concatenate(counts), np.concatenate(quality), np.concatenate(toxicity)
        failed = (table[:, 0] < LEAST_WORDS) | (100 * table[:, 4] > MOST_REPEATED_PERCENT * table[:, 0])
        kept = ~failed & (quality >= least_probability) & (toxicity < TOXIC_PROBABILITY)
        values = [*table.T, failed, quality, kept, toxicity]
        return pa.StructArray.from_arrays(
            [pa.array(v, kind) for v, kind in zip(values, FIELDS.values(), strict=True)], names=list(FIELDS)
        )

    return with_fields(documents, struct_udf(judge, _KIND)("text"), list(FIELDS))
