"""Removal of passages that repeat, found as windows of three consecutive lines.

Only lines with a word count; blank ones in between belong to the window. Of
all places where a window occurs, in the whole corpus, the first stays; at the
others the window's lines go, overlapping windows merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import matching, stored, without_matching
from vitrine.llm.text_arrays import struct_udf, text_slices, windows, with_fields

WINDOW_LINES = 3
_RESULT = ["text", "removed_lines"]
_WINDOWS = "array<struct<hash_a:long,hash_b:long,first:int,last:int>>"


def _line_windows(column: pa.Array) -> pa.Array:
    """Each text's windows: two hashes of their lines, and the numbers of their first and last line."""
    counts, parts = [np.zeros(1, dtype=np.int64)], []
    for _, texts in text_slices(column):
        word_starts, _, _ = texts.words()
        starts, ends, borders = texts.lines()
        hashes = texts.hashes(starts, ends)
        filled = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            lines = np.flatnonzero(filled[a:b])
            own = hashes[a:b][lines]
            n = max(0, len(own) - WINDOW_LINES + 1)
            counts.append([n])
            if n:
                parts.append((windows(own, WINDOW_LINES), windows(~own, WINDOW_LINES), lines[:n], lines[-n:]))
    offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.zeros(0, dtype=np.uint64)] * 4
    kinds = {"hash_a": pa.int64(), "hash_b": pa.int64(), "first": pa.int32(), "last": pa.int32()}
    values = [
        pa.array(x.view(np.int64) if kind == pa.int64() else x, kind)
        for x, kind in zip(columns, kinds.values(), strict=True)
    ]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, names=list(kinds)))


def _without_lines(column: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the lines numbered first to last in each of their spans, and how many went."""
    out, removed = [], []
    for text, own in zip(column, spans, strict=True):
        text, gone = text.as_py(), 0
        if own.is_valid and text is not None:
            lines = text.split("\n")
            step = np.zeros(len(lines) + 1, dtype=np.int64)
            np.add.at(step, own.values.field("first").to_numpy(), 1)
            np.add.at(step, own.values.field("last").to_numpy() + 1, -1)
            left = np.flatnonzero(np.cumsum(step[:-1]) == 0)
            gone = len(lines) - len(left)
            text = "\n".join(lines[i] for i in left)
        out.append(text)
        removed.append(gone)
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int32())], names=_RESULT)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and ``removed_lines``.

    The first occurrence is the one in the document with the lowest
    ``doc_id`` (null lowest), and there the topmost. Where a window overlaps
    its own first occurrence, only the lines beyond that go. A line therefore
    never goes unless an equal one stays in an earlier place. Texts under
    three lines with a word stay as they are, and null texts stay null. Rows
    equal in ``doc_id`` and ``text`` count as one document and are treated
    alike. A column ``removed_lines`` in the input is replaced.
    """
    find = F.arrow_udf(_line_windows, _WINDOWS)
    cut = struct_udf(_without_lines, "struct<text:string,removed_lines:int>")
    # Rows are told apart by id and text, so that repeated ids do not mix.
    row = F.xxhash64("doc_id", "text")
    found = documents.select(F.struct("doc_id", row.alias("row")).alias("doc"), F.inline(find("text")))
    repeated = (
        found.groupBy("hash_a", "hash_b")
        .agg(F.min(F.struct("doc", "first", "last")).alias("kept"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .drop("places")
    )
    within = F.col("doc").eqNullSafe(F.col("kept.doc"))
    later = (
        found.join(repeated, ["hash_a", "hash_b"])
        .where(~(within & (F.col("first") == F.col("kept.first"))))
        .withColumn("first", F.when(within, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")))
    )
    spans = later.groupBy(F.col("doc.row").alias("_row")).agg(
        F.collect_set(F.struct("first", "last")).alias("_spans")
    )
    marked, spans = documents.withColumn("_row", row), stored(spans, "line-spans")
    changed = with_fields(matching(marked, spans, "_row"), cut("text", "_spans"), _RESULT)
    # Texts that stay as they are need no Python.
    others = without_matching(marked, spans, "_row").withColumn("removed_lines", F.lit(0))
    columns = [*[F.col(f"`{c}`") for c in documents.columns if c != "removed_lines"], "removed_lines"]
    return changed.select(*columns).unionAll(others.select(*columns))
