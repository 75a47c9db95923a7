"""Near words, forms and roots against a comparison of all words."""

import random
from collections import Counter

import pytest

from vitrine.llm.spelling_variants import count_letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@pytest.mark.parametrize("longest_walk", [64, 9])
def test_near_words_match_all_pairs(spark, longest_walk):
    rng = random.Random(longest_walk)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(6, 14))) for _ in range(400)}
    words |= {"a" * n for n in range(6, 20)} | {"b" * 70, "b" * 71, "b" * 64 + "a", "b" * 65, "b" * 30 + "a" + "b" * 40}
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string"), 6, longest_walk).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    # The longest chain: each form is five times as frequent.
    counts = {"colour": 5, "colours": 25, "colourss": 125, "colourz": 125, "column": 7, "volume": 4, "short": 50}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert got == {
        "colour": ("colourz", "colourz", 5, 2, 125),
        "colours": ("colourss", "colourss", 25, 3, 125),
        "colourss": (None, "colourss", 125, 1, None),
        "colourz": (None, "colourz", 125, 2, None),
        "column": (None, "column", 7, 0, None),
    }
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    rows = [(1, "Été ÀB-cd_2x÷ Āz", "w"), (2, None, "w"), (3, "", "w"), (4, "CD cd", "w")]
    got = Counter()
    for r in count_letter_runs(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect():
        got[r.word] += r.n
    assert got == {"Été": 1, "Àb": 1, "cd": 3, "x÷": 1, "z": 1}


def test_counted_words_weigh_as_their_occurrences(spark):
    words = spark.createDataFrame([("colour", 3), ("colour", 2), ("colours", 25), ("volume", 4)], "word string, times long")
    got = {r.word: (r.form, r.n) for r in spelling_variants(words, occurrences="times").collect()}
    assert got == {"colour": ("colours", 5), "colours": (None, 25)}
