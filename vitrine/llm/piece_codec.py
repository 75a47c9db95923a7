"""SentencePiece encoding and decoding, in parallel within very long documents.

The tokenizer is a pair-merging (BPE) model whose merges never cross from a
character to a following space. A sequence of pieces is the encoding of its text
exactly if every two neighbours are the encoding of theirs, so encoding is a
search for the one path of weight 0 in a max-plus sense, where neighbours that
do not fit weigh minus infinity. A long document is cut into chunks anywhere.
Each chunk yields a transfer matrix between the pieces that may lie across its
two borders; the matrices are multiplied in order, which fixes the pieces at all
borders, and every chunk is then traced back on its own.
"""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.llm.text_arrays import text_slices
from vitrine.session import ensure_reliable_checkpoints

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768
SPACE = "▁"
# A protobuf message appended to a model overrides its settings: normalizer_spec.add_dummy_prefix = false.
_NO_PREFIX = b"\x1a\x02\x18\x00"

Span = tuple[int, int]
# Pairs of border states with weight 0. A state is how far a piece reaches before and past the border.
Matrix = frozenset[tuple[Span, Span]]
_START = (0, 0)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _whole_encoder(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def chunk_encoder(model: bytes) -> ChunkEncoder:
    return ChunkEncoder(model)


def combine(first: Matrix, second: Matrix) -> Matrix:
    """The max-plus product of two transfer matrices."""
    onward = defaultdict(set)
    for a, b in second:
        onward[a].add(b)
    return frozenset((a, c) for a, b in first for c in onward[b])


class ChunkEncoder:
    """Transfer matrices and pieces of chunks of text whose spaces are written as ``SPACE``."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        ids = range(self.library.get_piece_size())
        special = [self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused]
        self.ids = {self.library.id_to_piece(i): i for i in ids if not any(kind(i) for kind in special)}
        self.longest = max(map(len, self.ids))
        # Workers keep this between jobs, so it must stay small.
        self.fits = lru_cache(maxsize=1 << 16)(self._fits)

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text.replace(SPACE, " "))

    def _fits(self, left: str, right: str) -> bool:
        """Whether the two pieces side by side are the encoding of their text."""
        known = [p for p in (left, right) if p in self.ids]
        if len(known) == 2:
            return self.encode(left + right) == [self.ids[left], self.ids[right]]
        # A character outside the vocabulary never merges.
        return all(self.encode(p) == [self.ids[p]] for p in known)

    def _pieces_at(self, text: str, start: int) -> list[int]:
        """Where the pieces that start here may end."""
        ends = range(start + 2, min(len(text), start + self.longest) + 1)
        return [start + 1, *(end for end in ends if text[start:end] in self.ids)]

    def border_pieces(self, text: str, border: int) -> list[Span]:
        """All pieces that hold the character before the border."""
        starts = range(max(0, border - self.longest), border)
        return [(a, b) for a in starts for b in self._pieces_at(text, a) if b >= border]

    def _walk(self, text: str, low: int, high: int, entries: list[Span]) -> tuple[dict[Span, int], dict[Span, Span]]:
        """The pieces reached across ``high``, with the entries each is reached from as bits; and predecessors."""
        reached: dict[int, dict[Span, int]] = defaultdict(dict)
        exits: dict[Span, int] = {}
        before: dict[Span, Span] = {}
        for k, span in enumerate(entries):
            (exits if span[1] >= high else reached[span[1]])[span] = 1 << k
        # Every path stops before each word; between the first and the last word there is no choice.
        last_word = text.rfind(SPACE, low, high)
        while last_word > low and text[last_word - 1] == SPACE:
            last_word -= 1
        for at in range(low, high):
            nodes = reached.pop(at, None)
            if not nodes:
                continue
            if at < last_word and text[at] == SPACE and at and text[at - 1] != SPACE:
                bits = 0
                for b in nodes.values():
                    bits |= b
                reached[last_word][last_word, last_word] = bits
                before[last_word, last_word] = next(iter(nodes))
                continue
            for end in self._pieces_at(text, at):
                piece, bits = text[at:end], 0
                for (a, b), own in nodes.items():
                    if self.fits(text[a:b], piece) if a < b else self._fits_alone(piece):
                        bits |= own
                        before[at, end] = (a, b)
                if bits:
                    (exits if end >= high else reached[end])[at, end] = bits
        return exits, before

    def _fits_alone(self, piece: str) -> bool:
        return piece not in self.ids or self.encode(piece) == [self.ids[piece]]

    def matrix(self, text: str, low: int, high: int) -> Matrix:
        """The transfer matrix of ``text[low:high]``; the text around it must reach a piece's length."""
        entries = self.border_pieces(text, low) if low else [(0, 0)]
        exits, _ = self._walk(text, low, high, entries)
        return frozenset(
            ((low - a, b - low), (high - c, d - high))
            for (c, d), bits in exits.items()
            for k, (a, b) in enumerate(entries)
            if bits >> k & 1
        )

    def trace(self, text: str, low: int, high: int, entry: Span, leave: Span) -> list[int]:
        """The ids of the pieces after the entry state's up to the leaving state's."""
        first, at = (low - entry[0], low + entry[1]), (high - leave[0], high + leave[1])
        _, before = self._walk(text, low, high, [first])
        parts = []
        while at != first:
            previous = before[at]
            piece = text[previous[1] : at[1]] if at[0] == at[1] else text[at[0] : at[1]]
            parts.append(self.encode(piece))
            at = previous
        return [i for part in reversed(parts) for i in part]


def border_states(matrices: list[Matrix]) -> list[tuple[Span, Span]]:
    """Each chunk's entry and leaving state on the one path through all chunks."""
    prefixes = list(accumulate(matrices, combine))
    (state,) = {b for _, b in prefixes[-1]}
    out = []
    for k in range(len(matrices) - 1, -1, -1):
        open_states = {b for _, b in prefixes[k - 1]} if k else {_START}
        (entry,) = {a for a, b in matrices[k] if b == state and a in open_states}
        out.append((entry, state))
        state = entry
    return out[::-1]


def _ids(rows: list[list[int]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    values = np.concatenate([np.array(r, dtype=np.int32) for r in rows]) if rows else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _encode_long(documents: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """``documents`` with ``token_ids``, each text spread over several tasks."""
    ensure_reliable_checkpoints(documents.sparkSession)
    fields = "part:int,low:int,high:int,piece:string"

    def cut(column: pa.Array) -> pa.Array:
        margin, out = chunk_encoder(model).longest, []
        for text in column.to_pylist():
            text = SPACE + text.replace(" ", SPACE)
            parts = []
            for part, low in enumerate(range(0, len(text), chunk)):
                start, high = max(0, low - margin), min(len(text), low + chunk)
                piece = text[start : high + margin]
                parts.append({"part": part, "low": low - start, "high": high - start, "piece": piece})
            out.append(parts)
        kinds = [("part", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("piece", pa.string())]
        return pa.array(out, pa.list_(pa.struct(kinds)))

    def transfer(pieces: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        encoder = chunk_encoder(model)
        rows = zip(pieces.to_pylist(), lows.to_pylist(), highs.to_pylist(), strict=True)
        return pa.array([[[*a, *b] for a, b in encoder.matrix(*row)] for row in rows], pa.list_(pa.list_(pa.int32())))

    def settle(column: pa.Array) -> pa.Array:
        out = []
        for matrices in column.to_pylist():
            path = border_states([frozenset(((a, b), (c, d)) for a, b, c, d in m) for m in matrices])
            out.append([[*a, *b] for a, b in path])
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    def trace(pieces: pa.Array, lows: pa.Array, highs: pa.Array, states: pa.Array) -> pa.Array:
        encoder = chunk_encoder(model)
        rows = zip(pieces.to_pylist(), lows.to_pylist(), highs.to_pylist(), states.to_pylist(), strict=True)
        return _ids([encoder.trace(p, low, high, (a, b), (c, d)) for p, low, high, (a, b, c, d) in rows])

    numbers = "array<array<int>>"
    rows = documents.withColumn("_document", F.monotonically_increasing_id()).checkpoint()
    chunks = rows.select("_document", F.inline(F.arrow_udf(cut, f"array<struct<{fields}>>")("text")))
    # Spread, as few documents hold all chunks.
    chunks = chunks.repartition("_document", "part").checkpoint()
    matrices = chunks.select("_document", "part", F.arrow_udf(transfer, numbers)("piece", "low", "high").alias("matrix"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("part", "matrix"))), lambda m: m["matrix"])
    settled = matrices.groupBy("_document").agg(in_order.alias("matrices"))
    states = settled.select("_document", F.posexplode(F.arrow_udf(settle, numbers)("matrices")).alias("part", "states"))
    traced = chunks.join(states, ["_document", "part"]).select(
        "_document", "part", F.arrow_udf(trace, "array<int>")("piece", "low", "high", "states").alias("ids")
    )
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"]))
    encoded = traced.groupBy("_document").agg(ids.alias("token_ids"))
    return rows.join(encoded, "_document").drop("_document")


def encode_pieces(documents: DataFrame, model: bytes, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``documents`` with ``token_ids``: the ids of their text's pieces, as the tokenizer library gives them.

    Texts of more than ``chunk`` characters are encoded in chunks by several
    tasks, with the same result. A null text has null ids, an empty one none.
    An existing column ``token_ids`` is replaced. The model must be of the
    pair-merging kind and leave characters as they are.
    """

    def encode(column: pa.Array) -> pa.Array:
        encoder, out = _whole_encoder(model), []
        for row, texts in text_slices(column):
            out.append(_ids(encoder.encode(column.slice(row, len(texts)).fill_null("").to_pylist(), num_threads=1)))
        return pa.concat_arrays(out) if out else _ids([])

    documents = documents.drop("token_ids")
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    ids = F.when(F.col("text").isNotNull(), F.arrow_udf(encode, "array<int>")("text"))
    short = documents.where(~long).withColumn("token_ids", ids)
    return short.unionByName(_encode_long(documents.where(long), model, chunk))


def decode_pieces(token_ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids; null for null."""

    def decode(column: pa.Array) -> pa.Array:
        # Ids take far more room as Python numbers, so only one text's are at a time.
        texts = (None if ids is None else _whole_encoder(model).decode(ids) for ids in (x.as_py() for x in column))
        return pa.array(texts, pa.string(), size=len(column))

    return F.arrow_udf(decode, "string")(token_ids)
