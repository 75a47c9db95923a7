"""Hard negatives for embedding training: other-label rows that score just below an anchor's positives.

All anchors are compared with all rows, in blocks. Within a block of anchors a
spanning tree joins near ones. A row's score at a parent bounds its score at
the child: the two differ by no more than the length of the tree's edge times
the row's norm. Only rows whose bounds reach into the child's window of wanted
scores are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.tables import stored

# Components are rounded down to multiples of 1/STEPS, so that scores are whole numbers and exact.
STEPS = 256
TREE_ANCHORS = 1024
# Anchors and rows that one task compares.
BLOCK_ANCHORS, BLOCK_ROWS = 16_384, 16_384
_SLICE = 4096


def spanning_tree(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the rows, parents first, with each one's parent (a place in the order; -1: none) and distance.

    The tree has the least total length (Prim's algorithm). The order is depth first.
    """
    n = len(matrix)
    parent, near = np.full(n, -1), np.full(n, np.inf)
    inside = np.zeros(n, dtype=bool)
    children: list[list[int]] = [[] for _ in range(n)]
    at = 0
    for _ in range(n):
        inside[at] = True
        if parent[at] >= 0:
            children[parent[at]].append(at)
        gaps = np.sqrt(((matrix - matrix[at]) ** 2).sum(axis=1))
        closer = ~inside & (gaps < near)
        parent[closer], near[closer] = at, gaps[closer]
        at = int(np.where(inside, np.inf, near).argmin())
    order, left = [], [0] if n else []
    while left:
        order.append(left.pop())
        left += children[order[-1]]
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    parents = np.where(parent[order] < 0, -1, place[parent[order]])
    return np.array(order, dtype=np.int64), parents, np.where(parents < 0, 0, near[order])


def _scored(
    matrix: np.ndarray, anchors: np.ndarray, parents: np.ndarray, lengths: np.ndarray, window: Callable[[int], tuple]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(anchor, rows, scores)`` of all rows that may have a score in the anchor's window.

    ``window(anchor)`` gives the lowest and highest wanted score, and which rows count.
    """
    norms = np.sqrt((matrix**2).sum(axis=1))
    # Bounds at the anchors between the root and the current one.
    path: list[tuple[int, np.ndarray, np.ndarray]] = []
    for i, anchor in enumerate(anchors):
        while path and path[-1][0] != parents[i]:
            path.pop()
        low, high, counts = window(i)
        if path:
            # Scores are whole numbers; the half covers rounding.
            reach = lengths[i] * norms + 0.5
            least, most = path[-1][1] - reach, path[-1][2] + reach
            rows = np.flatnonzero(counts & (most >= low) & (least <= high))
        else:
            least = most = np.zeros(len(matrix))
            rows = np.arange(len(matrix))
        scores = matrix[rows] @ anchor
        least, most = least.copy(), most.copy()
        least[rows] = most[rows] = scores
        path.append((i, least, most))
        wanted = counts[rows] & (scores >= low) & (scores <= high)
        yield i, rows[wanted], scores[wanted]


def _width(table: pa.Table) -> int:
    return int(pc.max(pc.list_value_length(table["vector"])).as_py() or 0)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` rows of the highest scores, ties by smaller id."""
    if len(rows) > most:
        least = np.partition(scores, -most)[-most]
        rows, scores = rows[scores >= least], scores[scores >= least]
    order = np.lexsort((ids[rows], -scores))[:most]
    return rows[order], scores[order]


def _blocks(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
    """Each tree of anchors with each slice of rows."""
    width = max(_width(rows), _width(anchors))
    ids, labels, matrix = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
    order = np.lexsort((anchors["place"].to_numpy(), anchors["tree"].to_numpy()))
    anchors = anchors.take(pa.array(order))
    trees = anchors["tree"].to_numpy()
    cuts = [*np.flatnonzero(np.diff(trees, prepend=-1)), len(trees)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        tree = anchors.slice(a, b - a)
        joints = (_matrix(tree["vector"], width), tree["parent"].to_numpy(), tree["length"].to_numpy())
        for low in range(0, len(ids), _SLICE):
            part = slice(low, low + _SLICE)
            yield tree, joints, ids[part], labels[part], matrix[part]


def _positives(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The rows of each anchor's label with the highest scores."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        # The least score still wanted, from the slices so far.
        floors: dict[int, list[float]] = {}
        out = []
        for tree, joints, ids, labels, matrix in _blocks(rows, anchors) if len(rows) and len(anchors) else ():
            own, own_labels = tree["id"].to_numpy(), tree["label"].to_numpy()

            def window(i: int, own=own, own_labels=own_labels, ids=ids, labels=labels) -> tuple:
                best = floors.get(own[i], ())
                return (best[0] if len(best) == most else -np.inf), np.inf, (labels == own_labels[i]) & (ids != own[i])

            for i, found, scores in _scored(matrix, *joints, window):
                found, scores = _first(found, scores, ids, most)
                floors[own[i]] = sorted([*floors.get(own[i], ()), *scores])[-most:]
                out += [(own[i], ids[k], s) for k, s in zip(found, scores, strict=True)]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(most: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each positive of each anchor, the rows of other labels with the highest scores in the positive's window."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        best: dict[tuple[int, int], list[float]] = {}
        for tree, joints, ids, labels, matrix in _blocks(rows, anchors) if len(rows) and len(anchors) else ():
            own, own_labels = tree["id"].to_numpy(), tree["label"].to_numpy()
            positives = tree["positives"].to_pylist()

            def wanted(i: int, p: dict, own=own) -> tuple[float, float]:
                so_far = best.get((own[i], p["id"]), ())
                return max(low * p["score"] / 100, so_far[0] if len(so_far) == most else -np.inf), high * p["score"] / 100

            def window(i: int, labels=labels, own_labels=own_labels, positives=positives, wanted=wanted) -> tuple:
                bounds = [wanted(i, p) for p in positives[i]]
                return min(b[0] for b in bounds), max(b[1] for b in bounds), labels != own_labels[i]

            for i, found, scores in _scored(matrix, *joints, window):
                for p in positives[i]:
                    least, _ = wanted(i, p)
                    fits = (scores >= least) & (100 * scores >= low * p["score"]) & (100 * scores <= high * p["score"])
                    chosen, values = _first(found[fits], scores[fits], ids, most)
                    key = (own[i], p["id"])
                    best[key] = sorted([*best.get(key, ()), *values])[-most:]
                    out += [(*key, ids[k], p["score"], s) for k, s in zip(chosen, values, strict=True)]
        return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return search


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({n: pa.array([int(x) for x in c], pa.int64()) for n, c in zip(names, columns, strict=True)})


def _planted(anchors: pa.Table) -> pa.Table:
    """The anchors of one tree with their places in it."""
    order, parents, lengths = spanning_tree(_matrix(anchors["vector"], _width(anchors)))
    table = anchors.take(pa.array(order)).select(["tree", "id", "label", "vector"])
    for name, values in [("place", np.arange(len(order))), ("parent", parents), ("length", lengths)]:
        table = table.append_column(name, pa.array(values))
    return table


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    steps: int = STEPS,
) -> DataFrame:
    """Hard negatives for the anchors among ``vectors`` (vec_id, label, embedding).

    A row's score is its inner product with the anchor, over components
    rounded down to ``1 / steps`` and counted in such steps. An anchor's
    positives are the first ``positives`` other rows of its label by score. For
    each, the first ``negatives`` rows of other labels are returned whose score
    is from ``low_percent`` to ``high_percent`` of the positive's: ``(anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score)``. Ties go
    to the smaller id.

    Rows with a null id, label or embedding, or a component that is null or not
    finite, take no part; missing components of short embeddings count as
    zero; other columns are ignored. Scores are exact below 2^53.
    """
    component = F.col("component")
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~broken).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stored(rows, "vectors")
    count, anchor_count = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = -(-count // BLOCK_ROWS) or 1, -(-anchor_count // BLOCK_ANCHORS) or 1
    trees = -(-anchor_count // TREE_ANCHORS) or 1

    def dealt(blocks: int) -> Column:
        # A stored table's rows have the same numbers in every attempt, and equal rows have different ones.
        return (F.monotonically_increasing_id() % blocks).cast("int")

    planted = (
        rows.where("is_anchor")
        .withColumn("tree", dealt(trees))
        .groupBy("tree")
        .applyInArrow(_planted, "tree int, id long, label long, vector array<double>, place long, parent long, length double")
    )
    planted = stored(planted, "anchor_trees")
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))
    spread = rows.select("id", "label", "vector", dealt(row_blocks).alias("rows"), all_blocks.alias("anchors"))

    def compared(anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        anchors = anchors.withColumn("anchors", F.col("tree") % anchor_blocks).withColumn(
            "rows", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
        )
        block = ["rows", "anchors"]
        return spread.groupBy(*block).cogroup(anchors.groupBy(*block)).applyInArrow(search, schema)

    found = compared(planted, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    pairs = compared(
        planted.join(stored(chosen, "positives"), "id"),
        _negatives(negatives, low_percent, high_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        pairs.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
