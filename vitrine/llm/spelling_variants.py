"""Spelling variants of the words of a corpus: words one letter apart, led back to the common form.

Neighbours are found by walking a trie that is held as a table of edges. A
state (word, position, node, edits) says how far a word has been read and where
in the trie that led. Words first differ where one edit takes a state off its
own path; every further level joins the states with the edges by their next
letters, and those that come to the end of a word have found a neighbour.

Two words with one edit between them agree on their first or their last half.
So each word starts half-way down its own path, once in the trie of all words
and once in that of all reversed words. No state passes the crowded top of the
trie, and a walk takes half the levels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.text_arrays import mix, prefix_hashes
from vitrine.session import ensure_reliable_checkpoints

# Lower-case Latin letters in UTF-8; U+00C0 to U+00FF are two bytes, the first of them 0xC3.
LETTER_RUN = re.compile(rb"(?:[a-z]+|\xC3[\x80-\xBF])+")
# Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
# Longer words are compared by hashes, so the number of levels does not grow with the data.
LONGEST_WALK = 40
LEVEL_LETTERS = 8
LEVELS_PER_STEP = 4
_END = "."


def letter_bytes(text: str | None) -> bytes:
    """The UTF-8 bytes in which ``LETTER_RUN`` finds runs; only A-Z are lower-cased."""
    return (text or "").encode().lower()


def count_letter_runs(documents: DataFrame) -> DataFrame:
    """``(word, n)``: the longest runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in ``text``, with A-Z in lower case.

    Each task counts what it reads, so a word comes back once or a few times
    from each task. A null text has no runs; other columns are ignored.
    """

    def counted(found: Counter) -> pa.RecordBatch:
        words = pa.array(found, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(map(itemgetter(0), LETTER_RUN.finditer(letter_bytes(text.as_py()))))
                if len(found) > COUNTED_WORDS:
                    yield counted(found)
                    found = Counter()
        yield counted(found)

    return documents.select("text").mapInArrow(count, "word string, n long")


def _piece(text: Column, position: Column, letters: int) -> Column:
    """The next ``letters`` letters after ``position`` letters, filled up with end marks."""
    return F.rpad(F.substring(text, position + 1, F.lit(letters)), letters, _END)


def _by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with a hash of the columns to join by, which sorts faster than long texts that begin alike."""
    return df.withColumn("hash", F.xxhash64(*columns))


def _walk(words: DataFrame, least_letters: int, longest: int) -> DataFrame:
    """``(text, near)`` for the words (text, own) that become others, one edit apart, after their first ``own`` letters.

    The edit replaces a letter by a later one in code-point order, or deletes
    one, so every pair with such a beginning is found from one of its words. An
    edge is ``LEVEL_LETTERS`` letters long. The last one of a word leads to its
    end node, and from there to itself, so that finished states stay there.
    """
    text, position, node, piece = F.col("text"), F.col("position"), F.col("node"), F.col("piece")
    end = F.concat(text, F.lit(_END))
    passed = F.substring(text, F.lit(1), position)
    places = F.explode(F.sequence(F.lit(least_letters // 2), F.length(text))).alias("position")
    edges = words.select("text", places).select(
        passed.alias("node"), _piece(text, position, LEVEL_LETTERS).alias("piece"), "text", "position"
    )
    child = F.when(position + LEVEL_LETTERS > F.length(text), end).otherwise(F.concat(node, piece))
    edges = edges.select("node", "piece", child.alias("child")).distinct()
    loops = words.select(end.alias("node"), F.lit(_END * LEVEL_LETTERS).alias("piece"), end.alias("child"))
    edges = stored(_by_hash(edges.unionAll(loops), "node", "piece"), "trie_edges")

    path = words.select("text", F.explode(F.sequence("own", F.length(text) - 1)).alias("position"))
    path = path.select("text", "position", passed.alias("node"))
    # Another first letter, and the same ones after it.
    others = edges.select(
        "node", F.substring(piece, 1, 1).alias("letter"), F.substring(piece, 2, LEVEL_LETTERS).alias("rest"), "child"
    )
    replaced = (
        _by_hash(path.withColumn("rest", _piece(text, position + 1, LEVEL_LETTERS - 1)), "node", "rest")
        .join(_by_hash(others, "node", "rest"), ["hash", "node", "rest"])
        .where(F.col("letter") > _piece(text, position, 1))
        .select("text", (position + LEVEL_LETTERS).alias("position"), F.col("child").alias("node"))
    )
    # Of equal letters in a row it does not matter which is deleted.
    deleted = path.where(_piece(text, position, 1) != _piece(text, position + 1, 1))
    states = replaced.unionAll(deleted.select("text", (position + 1).alias("position"), "node"))
    # The longest word has half its letters to go, and the end mark.
    for level in range(1, -(-(longest - longest // 2 + 1) // LEVEL_LETTERS) + 1):
        states = (
            _by_hash(states.withColumn("piece", _piece(text, position, LEVEL_LETTERS)), "node", "piece")
            .join(edges, ["hash", "node", "piece"])
            .select("text", (position + LEVEL_LETTERS).alias("position"), F.col("child").alias("node"))
        )
        if level % LEVELS_PER_STEP == 0:
            states = states.checkpoint()
    return states.where(F.endswith(node, F.lit(_END))).select("text", F.rtrim(node, F.lit(_END)).alias("near"))


def _splits(column: pa.Array) -> pa.Array:
    """For each word and each place in it, a hash of both sides: with and without the letter there."""
    sizes, parts = [], []
    for word in column:
        # All letters are below U+0100.
        data = np.frombuffer(word.as_py().encode("latin-1"), dtype=np.uint8)
        n = len(data)
        spans = prefix_hashes(data)
        at, ends = np.arange(n + 1), np.full(n + 1, n)
        left = mix(spans(np.zeros_like(at), at))
        sides = np.concatenate([left + spans(at, ends), left[:n] + spans(at[1:], ends[1:])])
        parts.append((np.concatenate([at, at[:n]]), np.repeat([0, 1], [n + 1, n]), sides.view(np.int64)))
        sizes.append(2 * n + 1)
    place, lacks, sides = (np.concatenate(p) if parts else [] for p in (zip(*parts, strict=True) if parts else ([],) * 3))
    rows = pa.StructArray.from_arrays(
        [pa.array(place, pa.int32()), pa.array(lacks, pa.int32()), pa.array(sides, pa.int64())],
        names=["place", "lacks", "sides"],
    )
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), rows)


def _near_by_sides(words: DataFrame) -> DataFrame:
    """``(word, near)`` for words of any length that agree on both sides of one place.

    At most one letter for each member of the alphabet, and the word without
    it, share both sides of a place, so no group is large.
    """
    split = F.arrow_udf(_splits, "array<struct<place:int,lacks:int,sides:bigint>>")
    sides = stored(words.select("word", F.inline(split("word"))), "word_sides")
    others = sides.select(F.col("word").alias("near"), F.col("lacks").alias("near_lacks"), "place", "sides")

    def rest(word: str, lacks: str) -> Column:
        start = F.col("place") + F.col(lacks) + 1
        return F.concat(F.substring(word, F.lit(1), F.col("place")), F.substring(F.col(word), start, F.length(word)))

    return (
        sides.join(others, ["place", "sides"])
        .where((F.col("word") != F.col("near")) & (F.col("lacks") + F.col("near_lacks") > 0))
        .where(rest("word", "lacks") == rest("near", "near_lacks"))
        .select("word", "near")
        .distinct()
    )


def near_words(words: DataFrame, least_letters: int, longest_walk: int = LONGEST_WALK) -> DataFrame:
    """``(word, near)`` for all pairs of the distinct ``words`` with exactly one edit between them, both ways.

    An edit inserts, deletes or replaces one letter. Words have
    ``least_letters`` (2 or more) or more; those of more than ``longest_walk``
    do not go through the trie.
    """
    ensure_reliable_checkpoints(words.sparkSession)
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    short = words.where(F.length("word") <= longest_walk)
    half = F.floor(F.length("word") / 2).cast("int")
    walked = min(longest, longest_walk)
    ahead = _walk(short.select(F.col("word").alias("text"), half.alias("own")), least_letters, walked)
    back = short.select(F.reverse("word").alias("text"), (F.length("word") - half).alias("own"))
    back = _walk(back, least_letters, walked).select(F.reverse("text"), F.reverse("near"))
    near = ahead.unionAll(back).toDF("word", "near")
    if longest > longest_walk:
        near = near.unionAll(_near_by_sides(words.where(F.length("word") >= longest_walk)))
    # Both ways from each row: a union would walk twice.
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return near.select(F.inline(both)).distinct()


def spelling_variants(
    words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5, occurrences: str | None = None
) -> DataFrame:
    """The common form of each word, from ``words`` with one row per occurrence of ``word``.

    If the rows are counted already, in part or in full, ``occurrences`` names
    the column with their numbers.

    Words of ``least_letters`` or more that occur ``least_count`` times or more
    take part. A word's ``form`` is its most frequent near word (ties: the
    first in code-point order) if that is at least ``ratio`` times as frequent,
    else null; ``root`` follows the forms to the last and is the word itself if
    it has none. Returns ``(word, form, root, n, n_near, form_n)`` with the
    occurrences of word and form and the number of near words. Null words and
    other columns are ignored; without words the result is empty.
    """
    if least_letters < 2 or ratio < 2:
        raise ValueError("words need two letters or more, and forms must be more frequent")
    counted = words.groupBy("word").agg(F.sum(F.col(occurrences) if occurrences else F.lit(1)).alias("n"))
    # Short words leave after the counts are stored: a filter by length before would work out every word twice.
    counted = stored(counted.where(F.col("n") >= least_count), "word_counts").where(F.length("word") >= least_letters)
    near = near_words(counted.select("word"), least_letters).join(
        counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"
    )
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = counted.join(best, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms, "word_forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the words with a form; each round doubles the steps taken.

    Counts grow by the ratio with each step, so chains are short and have no loops.
    """
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("root", "further")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        roots = roots.checkpoint()
        moved = roots.where(F.col("further").isNotNull()).limit(1).count()
        roots = roots.drop("further")
        if not moved:
            return roots
