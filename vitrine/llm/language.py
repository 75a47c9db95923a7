"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier over byte n-grams
predicts each bit, and a text gets the language whose codeword disagrees least
with the predicted bits, each disagreement weighted by the classifier's loss.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.linear_models import NgramCells, fit_logistic, training_matrix
from vitrine.llm.tables import stored
from vitrine.llm.text_arrays import Texts, struct_udf, text_slices, with_fields

TRAINING_ROWS_PER_LANGUAGE = 500
# Beyond 200 languages each gives fewer texts, which bounds the training matrix.
MOST_TRAINING_ROWS = 100_000
UNDETERMINED = "und"
# A text is ambiguous if its two best languages are closer than this in probability.
AMBIGUOUS_WITHIN = 0.2

# Texts have places below this, from their hash.
_PLACES = 1 << 62

FIELDS = {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}


def codewords(count: int) -> np.ndarray:
    """A row of 0/1 bits for each of ``count`` languages.

    Up to five languages get the exhaustive code: every way to split them in
    two, once. More get random splits, about ten times log2 of their number,
    the best-separated of 50 draws.
    """
    if count <= 5:
        splits = np.arange(1, max(2, 1 << (count - 1)))
        return ((splits[None, :] >> np.arange(count)[:, None]) & 1).astype(np.float64)
    rng = np.random.default_rng(7)
    draws = [rng.integers(0, 2, (count, int(10 * np.log2(count)))) for _ in range(50)]

    def least_distance(code: np.ndarray) -> int:
        signs = (2 * code - 1).astype(np.float32)
        alike = signs @ signs.T
        np.fill_diagonal(alike, -code.shape[1])
        return int(code.shape[1] - alike.max()) // 2

    return max(draws, key=least_distance).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their codewords, and the bit classifiers' weights and biases."""

    cells: NgramCells
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    sharpness: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        """A row per text: the probability of each language."""
        return self.decode(self.cells.margins(texts, self.weights) + self.biases)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        # Mean logistic loss of the margins against each codeword.
        ones, zeros = np.logaddexp(0, -margins), np.logaddexp(0, margins)
        losses = (ones @ self.code.T + zeros @ (1 - self.code).T) / max(1, self.code.shape[1])
        shares = np.exp(-self.sharpness * (losses - losses.min(axis=1, keepdims=True)))
        return shares / shares.sum(axis=1, keepdims=True)


def _lowest_places(places: DataFrame, counts: dict[str, int], most: int) -> DataFrame:
    """The ``most`` lowest of ``places`` (lang, place) for each language of ``counts``, its number of places."""
    # Places are spread evenly, so those below a bound are somewhat more than needed; all of a rare language are.
    bounds = [(lang, int(min(1.0, (1.5 * most + 50) / n) * (_PLACES - 1))) for lang, n in counts.items()]
    bounds = places.sparkSession.createDataFrame(bounds, "lang string, bound long")
    near = places.join(F.broadcast(bounds), "lang").where(F.col("place") <= F.col("bound")).select("lang", "place")
    lowest = defaultdict(list)
    for lang, place in sorted(near.collect()):
        if len(lowest[lang]) < most:
            lowest[lang].append(place)
    rows = [(lang, place) for lang, own in lowest.items() for place in own]
    return places.sparkSession.createDataFrame(rows, "lang string, place long")


def train_language_model(
    documents: DataFrame, cells: NgramCells | None = None, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit on the texts and ``lang`` values of ``documents``.

    Each language gives ``rows_per_language`` different texts, chosen by their
    hash, or all if it has fewer; with very many languages, an equal part of
    ``MOST_TRAINING_ROWS``. Rows whose text or language is null are left out.
    Without any row every text is undetermined.
    """
    cells = cells or NgramCells(byte_sizes=(2, 3), word_sizes=(1,), bits=11)
    place = F.shiftrightunsigned(F.xxhash64("text"), 2).alias("place")
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", place)
    # A text counts once for a language, however often it occurs.
    places = stored(known.select("lang", "place").distinct(), "language-places")
    counts = places.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel(cells, [], np.zeros((0, 0)), np.zeros((cells.total, 0)), np.zeros(0), 0.0)
    most = max(1, min(rows_per_language, MOST_TRAINING_ROWS // len(counts)))
    chosen = _lowest_places(places, {r["lang"]: r["count"] for r in counts}, most)
    rows = known.join(F.broadcast(chosen), ["lang", "place"]).select("text", "lang").distinct()
    x, target = training_matrix(rows, "lang", cells)
    languages = sorted(set(target))
    code = codewords(len(languages))
    y = code[[languages.index(lang) for lang in target]]
    weights, biases = fit_logistic(x, y, steps=120)
    return LanguageModel(cells, languages, code, weights, biases, sharpness=4.0)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, its probability ``score``, and ``ambiguous``.

    Only the text decides. A text that is null or has no letter gets ``und``
    with score 0, as does every text if the model knows no language. Columns
    of ``documents`` with the name of a result column are replaced.
    """

    def identify(column: pa.Array) -> pa.Array:
        names, scores, close = [], [], []
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for row, texts in text_slices(column):
            if not model.languages:
                break
            shares = model.probabilities(texts)
            best = shares.argmax(axis=1)
            ranked = np.sort(np.pad(shares, ((0, 0), (1, 0))), axis=1)
            has = lettered[row : row + len(texts)]
            names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has, strict=True)]
            scores.append(np.where(has, ranked[:, -1], 0.0))
            close.append(~has | (ranked[:, -1] - ranked[:, -2] < AMBIGUOUS_WITHIN))
        if not model.languages:
            names, scores, close = [UNDETERMINED] * len(column), [np.zeros(len(column))], [np.ones(len(column), bool)]
        values = [names, np.concatenate(scores or [np.zeros(0)]), np.concatenate(close or [np.zeros(0, bool)])]
        return pa.StructArray.from_arrays(
            [pa.array(v, kind) for v, kind in zip(values, FIELDS.values(), strict=True)], names=list(FIELDS)
        )

    kind = "struct<lang_pred:string,score:double,ambiguous:boolean>"
    return with_fields(documents, struct_udf(identify, kind)("text"), list(FIELDS))
