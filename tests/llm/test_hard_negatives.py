"""Hard negatives against a search by sorting all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import hard_negatives
from vitrine.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def expected(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    kept = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    vectors = {r[0]: [int(np.floor(256 * float(np.float32(x)))) for x in r[2]] for r in kept}
    labels = {r[0]: r[1] for r in kept}
    out = []
    for anchor in filter(is_anchor, vectors):
        scores = {i: sum(a * b for a, b in zip(v, vectors[anchor])) for i, v in vectors.items()}
        order = sorted((i for i in scores if i != anchor), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[anchor]][:positives]:
            fits = [i for i in order if labels[i] != labels[anchor] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            out += [(anchor, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1024, 16_384, 16_384), (4, 8, 50)])
def test_matches_a_full_search(spark, monkeypatch, blocks):
    for name, value in zip(["TREE_ANCHORS", "BLOCK_ANCHORS", "BLOCK_ROWS"], blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, 6))
    rows = [(i, i % 4, [float(x) for x in centres[i % 4] * 0.3 + rng.standard_normal(6) * 0.4], "x") for i in range(180)]
    # A third are copies of one vector, with equal scores.
    rows += [(1000 + i, i % 2, rows[7][2], "copy") for i in range(90)]
    # Odd rows: these take no part.
    rows += [(2000, None, rows[0][2], ""), (2010, 1, None, ""), (2020, 1, [None] * 6, ""), (2030, 1, [float("nan")] * 6, "")]
    # Shorter vectors, also an empty one.
    rows += [(3000, 1, [0.5, 0.5], ""), (3001, 2, [], "")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 0, [1.0], ""), (2, 0, [1.0], "")], SCHEMA)
    assert mine_hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(one, F.lit(True)).count() == 0


def test_spanning_tree_is_the_shortest():
    points = np.array([[0.0], [5.0], [1.0], [9.0], [6.0]])
    order, parents, lengths = spanning_tree(points)
    assert sorted(order) == [0, 1, 2, 3, 4] and parents[0] == -1 and all(parents[i] < i for i in range(5))
    assert lengths.sum() == 9
