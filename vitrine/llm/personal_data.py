"""Personal data in texts: patterns, completed by a skip-chain conditional random field.

The patterns find well-formed email addresses, IP addresses, card and phone
numbers. The random field then labels the remaining tokens that hold a digit or
an ``@``: neighbouring tokens are joined, and so are distant ones with the same
digits or name, so that a number written in full once is also recognised where
it recurs in part. What the patterns found is given; messages passed along all
joints carry it through the document.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.linear_models import fit_logistic, sigmoid
from vitrine.llm.text_arrays import struct_udf, with_fields

KINDS = ["email", "ip", "card", "phone"]
# Token contexts that the field is fitted on: the most frequent of the whole corpus.
MOST_CONTEXTS = 4000
LEAST_PROBABILITY = 0.95
# Messages are passed until none changes by more than SETTLED.
SETTLED = 1e-3
SWINGING_ROUNDS = 100
MOST_ROUNDS = 2000

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is never entered halfway, which keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_CELLS = 256

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all pattern matches, in order; kinds are places in ``KINDS``."""
    spans = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            spans.append((start, 0, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


@dataclass
class Tokens:
    """The marked tokens of a text: spans, contexts, known labels (0: none) and joints.

    ``joints`` are between neighbours, and between a token and its last repeat.
    ``anchors`` join further repeats to the first one that a pattern found.
    """

    spans: list[tuple[int, int]]
    contexts: list[tuple[str, str, str]]
    known: list[int]
    joints: list[tuple[int, int]]
    anchors: list[tuple[int, int]]


def _shape(token: str) -> str:
    """The token with runs of letters and digits shortened: ``555-0271`` is ``3-4``."""
    token = re.sub(r"[^\W\d_]+", "a", token[:40])
    return re.sub(r"[0-9]+", lambda m: str(len(m[0])), token)


def marked_tokens(text: str, found: list[Span]) -> Tokens:
    """The tokens with a digit or ``@``; those inside a pattern's match are known."""
    out = Tokens([], [], [], [], [])
    same: dict[str, list[int]] = defaultdict(list)
    end, k = 0, 0
    for mark in iter(lambda: _MARKED.search(text, end), None):
        # The whole token around the mark, and its neighbours.
        start = mark.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        token = _TOKEN.match(text, start)
        before = text[max(0, start - 40) : start].split()[-1:] or [""]
        end = token.end()
        after = _TOKEN.search(text, end, end + 40)
        while k < len(found) and found[k][2] <= start:
            k += 1
        inside = k < len(found) and found[k][0] < end
        out.spans.append((start, end))
        out.contexts.append((_shape(token[0]), _shape(before[0]), _shape(after[0]) if after else ""))
        out.known.append(found[k][1] + 1 if inside else 0)
        i = len(out.spans) - 1
        if i and not text[out.spans[i - 1][1] : start].strip() and start - out.spans[i - 1][1] == 1:
            out.joints.append((i - 1, i))
        # Repeated or similar tokens: the same name before an "@", or the same last seven digits.
        name, digits = token[0].partition("@")[0].lower(), _digits(token[0])
        key = name if "@" in token[0] else digits[-7:] if len(digits) >= 7 else None
        if key:
            if same[key]:
                out.joints.append((same[key][-1], i))
            same[key].append(i)
    for places in same.values():
        first = next((k for k, i in enumerate(places) if out.known[i]), None)
        if first is not None:
            far = [i for k, i in enumerate(places) if not out.known[i] and abs(k - first) > 1]
            out.anchors += [(places[first], i) for i in far]
    return out


@dataclass(frozen=True)
class EntityField:
    """Weights of the token contexts for each label, and the strength of a joint."""

    weights: np.ndarray
    biases: np.ndarray
    agreement: float

    def beliefs(self, tokens: Tokens) -> np.ndarray:
        """A row per token: the probability of no entity and of each kind, by loopy message passing."""
        margins = _context_features(tokens.contexts) @ self.weights + self.biases
        own = np.log(sigmoid(margins) + 1e-9)
        for i, label in enumerate(tokens.known):
            if label:
                # No number of messages outweighs a pattern's match.
                own[i] = np.where(np.arange(own.shape[1]) == label, 0.0, -1e9)
        joints = np.array(tokens.joints + tokens.anchors, dtype=np.int64).reshape(-1, 2)
        if not len(joints):
            return _shares(own)
        # Each joint carries a message either way; the one back is half the table further.
        senders, receivers = np.concatenate([joints, joints[:, ::-1]]).T
        messages = np.zeros((len(senders), own.shape[1]))
        for step in range(MOST_ROUNDS):
            out = _received(own, receivers, messages)[senders] - np.roll(messages, len(joints), axis=0)
            # The receiver has the sender's label, with the joint's strength, or any.
            fresh = np.logaddexp(out + self.agreement, np.logaddexp.reduce(out, axis=1, keepdims=True))
            fresh -= fresh.max(axis=1, keepdims=True)
            change = np.abs(fresh - messages).max()
            # Messages that still swing are averaged, which brings them to rest.
            messages = fresh if step < SWINGING_ROUNDS else (fresh + messages) / 2
            if change < SETTLED:
                break
        return _shares(_received(own, receivers, messages))


def _received(own: np.ndarray, receivers: np.ndarray, messages: np.ndarray) -> np.ndarray:
    """``own`` plus the sum of the messages to each token."""
    sums = [np.bincount(receivers, column, minlength=len(own)) for column in messages.T]
    return own + np.stack(sums, axis=1)


def _shares(own: np.ndarray) -> np.ndarray:
    shares = np.exp(own - own.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def _context_features(contexts: list[tuple[str, str, str]]) -> np.ndarray:
    rows = np.zeros((len(contexts), 3 * _CELLS), dtype=np.float32)
    for i, context in enumerate(contexts):
        for k, shape in enumerate(context):
            cell = int.from_bytes(hashlib.blake2b(shape.encode(), digest_size=2).digest()) % _CELLS
            rows[i, k * _CELLS + cell] = 1
    return rows


def train_entity_field(documents: DataFrame, most_contexts: int = MOST_CONTEXTS) -> EntityField:
    """Fit on all texts, with the patterns' matches as labels.

    Contexts are counted over the whole corpus; the ``most_contexts`` most
    frequent ones are fitted on. A joint's strength follows from how often
    joined tokens agree.
    """

    def contexts(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            if text and _MARKED.search(text):
                tokens = marked_tokens(text, pattern_spans(text))
                rows = [[*c, str(label)] for c, label in zip(tokens.contexts, tokens.known, strict=True)]
                known = [(tokens.known[a], tokens.known[b]) for a, b in tokens.joints]
                out.append(rows + [["", "", "", "agree" if a == b else "differ"] for a, b in known if a or b])
            else:
                out.append([])
        return pa.array(out, pa.list_(pa.list_(pa.string())))

    read = F.arrow_udf(contexts, "array<array<string>>")
    counted = documents.select(F.explode(read("text")).alias("context")).groupBy("context").count()
    joints = {"agree": 1, "differ": 1}
    judged = F.col("context")[3].isin(list(joints))
    joints |= {r["context"][3]: r["count"] for r in counted.where(judged).collect()}
    rows = counted.where(~judged).orderBy(F.desc("count"), "context").limit(most_contexts).collect()
    labels = np.array([int(r["context"][3]) for r in rows], dtype=np.int64)
    y = (labels[:, None] == np.arange(len(KINDS) + 1)).astype(np.float64)
    # Square roots keep rare contexts from being drowned.
    shares = np.sqrt([r["count"] for r in rows])
    x = _context_features([tuple(r["context"][:3]) for r in rows])
    weights, biases = fit_logistic(x, y, steps=150, shares=shares / max(1.0, shares.sum()))
    if not len(rows):
        biases[0] = 10.0
    return EntityField(weights, biases, float(np.log(max(1.0, joints["agree"] / joints["differ"]))))


def find_personal_data(
    documents: DataFrame, field: EntityField, least_probability: float = LEAST_PROBABILITY
) -> DataFrame:
    """``documents`` with ``pattern_spans`` and ``added_spans`` of personal data in ``text``.

    Both are arrays of (start, end, kind) in code points, end exclusive, kinds
    as in ``KINDS``. Added spans are tokens that no pattern matched and that
    the field gives a kind with ``least_probability`` or more. A null text has
    none. Columns of these names in ``documents`` are replaced.
    """
    names = ["pattern_spans", "added_spans"]

    def find(column: pa.Array) -> pa.Array:
        found, added = [], []
        for text in column.to_pylist():
            own = pattern_spans(text) if text and _MARKED.search(text) else []
            extra = []
            if text and _MARKED.search(text):
                tokens = marked_tokens(text, own)
                if not all(tokens.known):
                    beliefs = field.beliefs(tokens)
                    for (start, end), known, row in zip(tokens.spans, tokens.known, beliefs, strict=True):
                        kind = int(row.argmax())
                        if not known and kind and row[kind] >= least_probability:
                            extra.append((start, kind - 1, end))
            found.append([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in own])
            added.append([{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in extra])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(added, kind)], names=names)

    spans = "array<struct<start:int,end:int,kind:string>>"
    return with_fields(documents, struct_udf(find, f"struct<pattern_spans:{spans},added_spans:{spans}>")("text"), names)
