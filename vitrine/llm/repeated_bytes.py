"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes has an anchor, the smallest-hashed stretch of
``CORE`` bytes in it, so equal strings have equal anchors at the same place.
Consecutive strings with one anchor form a run. Runs whose core occurs nowhere
else are done with, and runs that occur entirely elsewhere are repeated as a
whole; for the rest, which lie at the edges of repeated passages, suffix sorting
tells which of their strings recur.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.suffix_order import suffix_array
from vitrine.llm.tables import matching, stored, with_matching
from vitrine.llm.text_arrays import Texts, mix, prefix_hashes, struct_udf, text_slices, with_fields

LENGTH = 200
CORE = 100
# Edge runs that are suffix-sorted together, and the most of one core among them.
BUCKET_RUNS = 2048
PART_RUNS = 512
_PLACE_BITS = 32

_RESULT = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}


def anchor_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """``(text, core, content, low, high, anchor)`` of all runs.

    ``core`` and ``content`` are hashes of the anchored stretch and of all
    bytes of the run's strings, which start from ``low`` to ``high``; places
    are counted from the start of the text.
    """
    data, borders = texts.data, texts.borders
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashed = prefix_hashes(data)
    places = np.arange(len(data) - CORE + 1)
    cores = hashed(places, places + CORE)
    # The place in the low bits makes the leftmost of equal stretches the anchor.
    low_bits = np.uint64(_PLACE_BITS)
    ranked = (cores >> low_bits << low_bits) | places.astype(np.uint64)
    # Minima of a sliding window, from running minima of blocks of its width to either side.
    width = LENGTH - CORE + 1
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    # Strings that would cross into the next text have no run.
    text = np.repeat(np.arange(len(texts)), np.diff(borders))[:count]
    anchor[np.arange(count) + LENGTH > borders[text + 1]] = -1
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], count) - 1
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    text, anchor = text[first], anchor[first]
    content = mix(hashed(first, last + LENGTH) + (anchor - first).astype(np.uint64))
    start = borders[text]
    return text, cores[anchor].view(np.int64), content.view(np.int64), first - start, last - start, anchor - start


def _most_in_common(contexts: list[bytes]) -> list[int]:
    """For each context the longest beginning that it shares with another one: a neighbour's, in sorted order."""
    most = [0] * len(contexts)
    order = sorted(range(len(contexts)), key=contexts.__getitem__)
    for i, j in pairwise(order):
        shared = len(commonprefix((contexts[i], contexts[j])))
        most[i], most[j] = max(most[i], shared), max(most[j], shared)
    return most


def possible_strings(runs: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int]]:
    """For each run ``(core, anchor, strings, bytes)`` the first and last start of strings that may recur.

    A string can only recur in another run of its core that agrees with it on
    both sides of the core. No string that does is left out; the last start
    comes before the first if there is none.
    """
    by_core = defaultdict(list)
    for k, run in enumerate(runs):
        by_core[run[0]].append(k)
    out = [(0, -1)] * len(runs)
    for own in by_core.values():
        before = _most_in_common([runs[k][3][: runs[k][1]][::-1] for k in own])
        after = _most_in_common([runs[k][3][runs[k][1] + CORE :] for k in own])
        for k, left, right in zip(own, before, after, strict=True):
            _, anchor, strings, _ = runs[k]
            out[k] = max(0, anchor - left), min(strings - 1, anchor + CORE + right - LENGTH)
    return out


def recurring_starts(runs: list[tuple[int, int, int, bytes]]) -> list[list[int]]:
    """For each run ``(core, anchor, strings, bytes)`` the starts of strings that another place has too.

    What cannot recur is cut off first. The rest of the runs is suffix-sorted as
    one text, in which a core is one symbol; equal strings are neighbours in
    that order.
    """
    out: list[list[int]] = [[] for _ in runs]
    kept = [(k, first, last) for k, (first, last) in enumerate(possible_strings(runs)) if first <= last]
    cut = []
    for k, first, last in kept:
        core, anchor, _, data = runs[k]
        cut.append((core, anchor - first, last - first + 1, data[first : last + LENGTH]))
    for (k, first, _), starts in zip(kept, _equal_neighbours(cut), strict=True):
        out[k] = [first + i for i in starts]
    return out


def _equal_neighbours(runs: list[tuple[int, int, int, bytes]]) -> list[list[int]]:
    """As ``recurring_starts``, by suffix sorting alone."""
    symbols: dict[int, int] = {}
    joined: list[int] = []
    owner: list[tuple[int, int] | None] = []
    for k, (core, anchor, strings, data) in enumerate(runs):
        joined += data[:anchor]
        joined.append(symbols.setdefault(core, 257 + len(symbols)))
        joined += data[anchor + CORE :]
        joined.append(256)
        owner += [(k, i) for i in range(strings)]
        owner += [None] * (len(joined) - len(owner))
    out: list[list[int]] = [[] for _ in runs]
    before, string = None, b""
    for place in suffix_array(joined):
        own = owner[place]
        if own is None:
            continue
        k, i = own
        here = runs[k][3][i : i + LENGTH]
        if here == string:
            out[k].append(i)
            if before is not None:
                out[before[0]].append(before[1])
            before = None
        else:
            before, string = own, here
    return [sorted(x) for x in out]


def _ranges(starts: list[int]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for i in starts:
        if out and out[-1]["last"] == i - 1:
            out[-1]["last"] = i
        else:
            out.append({"first": i, "last": i})
    return out


def _edge_ranges(edges: DataFrame, documents: DataFrame) -> DataFrame:
    """``(core, content, first, last)``: strings of edge runs that recur, counted from the run's first.

    ``edges`` holds one run for each (core, content), with its place.
    """
    def slices(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            data = text.encode()
            out.append([r | {"data": data[r["low"] : r["high"] + LENGTH]} for r in own])
        return pa.array(out, run_type)

    names = ["core", "content", "low", "high", "anchor", "parts"]
    run_type = pa.list_(pa.struct([*[(n, pa.int64()) for n in names], ("data", pa.binary())]))
    fields = ",".join(f"{n}:long" for n in names)
    by_row = edges.groupBy("row").agg(F.collect_list(F.struct(*names)).alias("runs"))
    cut = F.arrow_udf(slices, f"array<struct<{fields},data:binary>>")
    found = matching(documents, stored(by_row, "edge-runs"), "row").dropDuplicates(["row"])
    found = found.select(F.inline(cut("text", "runs")))
    part = F.pmod(F.xxhash64("content"), "parts")
    buckets = edges.count() // BUCKET_RUNS + 1
    found = found.withColumn("part", part).withColumn("bucket", F.pmod(F.xxhash64("core", "part"), F.lit(buckets)))
    found = stored(found, "edge-texts")

    def sort(table: pa.Table) -> pa.Table:
        rows = table.select(["core", "content", "low", "high", "anchor", "data"]).to_pylist()
        starts = recurring_starts([(r["core"], r["anchor"] - r["low"], r["high"] - r["low"] + 1, r["data"]) for r in rows])
        out = [{"core": r["core"], "content": r["content"]} | x for r, s in zip(rows, starts, strict=True) for x in _ranges(s)]
        return pa.Table.from_pylist(out, schema=pa.schema([(n, pa.int64()) for n in ("core", "content", "first", "last")]))

    within = found.groupBy("bucket").applyInArrow(sort, "core long, content long, first long, last long")

    # A core with more runs than one bucket should hold is dealt over parts; their strings also meet by hash.
    def strings(data: pa.Array) -> pa.Array:
        digests = [
            [hashlib.blake2b(x[i : i + LENGTH], digest_size=16).digest() for i in range(len(x) - LENGTH + 1)]
            for x in data.to_pylist()
        ]
        return pa.array(digests, pa.list_(pa.binary()))

    dealt = found.where("parts > 1").select(
        "core", "content", F.posexplode(F.arrow_udf(strings, "array<binary>")("data")).alias("first", "string")
    )
    common = dealt.groupBy("string").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    across = dealt.join(common, "string").select("core", "content", F.col("first").cast("long"), F.col("first").cast("long"))
    return within.unionAll(across.toDF("core", "content", "first", "last"))


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for their ``text``.

    Each text is a string of UTF-8 bytes (null: empty). Every byte that lies
    in a string of ``LENGTH`` bytes which also starts at another place, in any
    document, is removed, the first occurrence too; ``kept`` holds the other
    bytes and ``n_spans`` counts the removed stretches. Rows equal in
    ``doc_id`` and ``text`` are places of their own. Existing columns of these
    names are replaced.
    """
    row = F.xxhash64("doc_id", "text")
    texts = documents.select(row.alias("row"), "text")
    names = ["core", "content", "low", "high", "anchor"]

    def find(column: pa.Array) -> pa.Array:
        counts, columns = [np.zeros(1, dtype=np.int64)], []
        for _, part in text_slices(column):
            text, *values = anchor_runs(part)
            counts.append(np.bincount(text, minlength=len(part)))
            columns.append(values)
        arrays = [np.concatenate(x) for x in zip(*columns, strict=True)] or [np.zeros(0, dtype=np.int64)] * 5
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in arrays], names=names)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), runs)

    kind = "array<struct<core:long,content:long,low:long,high:long,anchor:long>>"
    runs = texts.select("row", F.inline(F.arrow_udf(find, kind)("text")))
    cores = runs.groupBy("core").agg(
        F.count(F.lit(1)).alias("places"), F.min("content").alias("least"), F.max("content").alias("most")
    )
    cores = cores.where("places > 1").select("core", (F.col("least") != F.col("most")).alias("varies"))
    repeated = stored(runs.join(cores, "core"), "repeated-runs")

    # Where a core's runs all have the same content, they are repeated as a whole.
    varied = repeated.where("varies")
    classes = varied.groupBy("core", "content").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("row", "low", "high", "anchor")).alias("run")
    )
    classes = stored(classes, "run-classes")
    parts = classes.groupBy("core").agg(F.ceil(F.count(F.lit(1)) / PART_RUNS).alias("parts"))
    edges = classes.join(parts, "core").select("core", "content", "parts", "run.*")
    whole = classes.where("places > 1").select("core", "content", F.lit(0).cast("long"), F.lit(LENGTH).cast("long"))
    recurring = whole.toDF("core", "content", "first", "last").unionAll(_edge_ranges(edges, texts))
    ranges = recurring.groupBy("core", "content").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    low, high = F.col("low") + F.col("first"), F.least("high", F.col("low") + F.col("last"))
    spans = (
        varied.join(ranges, ["core", "content"])
        .select("row", "low", "high", F.inline("ranges"))
        .select("row", F.struct(low.alias("a"), high.alias("b")).alias("span"))
        .unionAll(repeated.where("not varies").select("row", F.struct(F.col("low").alias("a"), F.col("high").alias("b"))))
        .groupBy(F.col("row").alias("_row"))
        .agg(F.collect_set("span").alias("_spans"))
    )

    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(column, spans, strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            step = np.zeros(len(data) + 1, dtype=np.int32)
            if own.is_valid:
                np.add.at(step, own.values.field("a").to_numpy(), 1)
                np.add.at(step, own.values.field("b").to_numpy() + LENGTH, -1)
            gone = np.cumsum(step)[:-1] > 0
            removed = np.count_nonzero(np.diff(gone, prepend=False, append=False)) // 2
            rows.append((len(data), int(gone.sum()), removed, data[~gone].tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.StructArray.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=list(_RESULT)
        )

    result = ",".join(f"{name}:{kind}" for name, kind in _RESULT.items())
    marked = with_matching(documents.withColumn("_row", row), stored(spans, "spans"), "_row")
    return with_fields(marked, struct_udf(cut, f"struct<{result}>")("text", "_spans"), list(_RESULT)).drop("_row", "_spans")
