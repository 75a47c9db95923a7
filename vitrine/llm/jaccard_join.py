"""Exact Jaccard similarity join of documents on their word shingles.

Equal shingle sets form one node. Candidates come from signatures: the hashed
shingle space is cut into so many parts that two similar sets, which differ in
few shingles, must agree entirely on at least one part. Pairs that only share a
signature few nodes have are checked by small sketches of their sets, which rule
out most of them without moving a text. Nodes connected by what is left are
brought together in blocks of bounded size, and inside a block a token-group
matrix decides what is compared: sets are put in groups of similar
ones, each group stores the union of its shingles, and a set is compared with a
group's members only if its overlap with that union allows a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.tables import BROADCAST_KEYS, matching, stored
from vitrine.llm.text_arrays import mix, struct_udf, text_slices, windows, with_fields
from vitrine.session import ensure_reliable_checkpoints, small_batches

BLOCK_NODES = 256
# Sizes are classed by powers of this; sets of neighbouring classes can still be similar.
_CLASS_RATIO = 1.5
_SPARE_PARTS = 2
# Shingles are counted in so many cells, which tasks send in parts.
COUNT_CELLS = 1 << 20
COUNT_PARTS = 256
# The nodes of a signature that has no more than these are checked pair by pair.
FEW_NODES = 8


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its different shingles, A-Z in lower case.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    out = []
    for _, texts in text_slices(column):
        texts = texts.lower()
        starts, ends, borders = texts.words()
        hashes = texts.hashes(starts, ends)
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            out.append(np.unique(windows(hashes[a:b], min(words, b - a))) if b > a else hashes[:0])
    return out


@dataclass(frozen=True)
class Similarity:
    """Two sets link if 100 * shared shingles >= percent * all shingles of either."""

    words: int
    percent: int

    def links(self, a: np.ndarray, b: np.ndarray) -> bool:
        if self.percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
            return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)

    def signatures(self, shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """Values of which linked, unequal sets share at least one.

        A set of n shingles differs from a linked one of at most m in at most
        d = (n + m) (100 - percent) / (100 + percent) shingles, each of which
        spoils one part. So of any d + 1 parts one is equal in both sets. Each
        set gives its d + 1 rarest parts: of these, the rarest that both sets
        have is among the other set's rarest as well. How rare a part is
        follows from ``rarity``, a number for each cell of shingles. Any
        numbers will do, but good ones keep sets apart that are not linked.
        """
        size = len(shingles)
        if not size:
            return shingles
        most_linked = 100 * size // self.percent
        rare = rarity[shingles % np.uint64(len(rarity))] if len(rarity) else np.ones(size, dtype=np.uint64)
        rare_sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(rare, dtype=np.uint64)])
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles))])
        out = []
        for level in range(_size_class(size), _size_class(most_linked) + 1):
            most = int(_CLASS_RATIO ** (level + 1))
            apart = 2 * most * (100 - self.percent) // (100 + self.percent)
            if not apart:
                continue
            own_apart = (size + min(most, most_linked)) * (100 - self.percent) // (100 + self.percent)
            for way, finer in enumerate([108, 150, 250]):
                parts = apart * finer // 100 + 1 + _SPARE_PARTS
                # Sorted hashes fall into the parts in order.
                places = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                borders = np.searchsorted(places, np.arange(parts + 1, dtype=np.uint64))
                kind = mix(np.array([3 * level + way + 1], dtype=np.uint64))
                values = mix(sums[borders[1:]] - sums[borders[:-1]] + np.arange(parts, dtype=np.uint64) * kind)
                filled = borders[1:] > borders[:-1]
                enough = filled.sum() > own_apart
                # Without enough filled parts in any way, the last one counts empty parts as well.
                if enough or way < 2:
                    weights = (rare_sums[borders[1:]] - rare_sums[borders[:-1]])[filled]
                    values = values[filled]
                    values = values[np.lexsort((values, weights))[::-1][: own_apart + 1]]
                out.append(values)
                if enough:
                    break
        return np.concatenate(out) if out else shingles[:0]

    def may_link(self, sizes_a: np.ndarray, a: np.ndarray, sizes_b: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pairs of sets of these sizes can link, by their sketches, a row each.

        Every shingle that one set alone has changes one bit, so at least as
        many shingles differ as bits do. The longer sketch is folded first.
        """
        while a.shape[1] > b.shape[1]:
            a = a[:, : a.shape[1] // 2] ^ a[:, a.shape[1] // 2 :]
        while b.shape[1] > a.shape[1]:
            b = b[:, : b.shape[1] // 2] ^ b[:, b.shape[1] // 2 :]
        differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
        differ = np.maximum(differ, np.abs(sizes_a - sizes_b))
        return differ * (100 + self.percent) <= (sizes_a + sizes_b) * (100 - self.percent)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each cell of shingles, set if their number is odd; 64-bit words, about a bit for each shingle."""
    words = 1 << max(0, (len(shingles) - 1).bit_length() - 6)
    out = np.zeros(words, dtype=np.uint64)
    np.bitwise_xor.at(out, shingles % np.uint64(words), np.uint64(1) << (shingles >> np.uint64(58)))
    return out


def _size_class(size: int) -> int:
    """The class c with ratio^c <= size <= int(ratio^(c + 1)), the lowest if several."""
    level = 0
    while int(_CLASS_RATIO ** (level + 1)) < size:
        level += 1
    return level


def linked_sets(sets: list[np.ndarray], similar: Similarity) -> list[int]:
    """For each set the lowest position among the sets that links connect it with, itself included.

    Sets with the same smallest shingle form a group. Sets already connected
    are not compared again, so a block of near copies takes few comparisons.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    _, group = np.unique(np.array([s[0] for s in sets], dtype=np.uint64), return_inverse=True)
    members = [np.flatnonzero(group == g) for g in range(group.max() + 1)] if len(sets) else []
    # The token-group matrix, row by row: the groups whose union has a shingle.
    shingles = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    owner = np.repeat(group, [len(s) for s in sets])
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    for i, own in enumerate(sets):
        low, high = np.searchsorted(shingles, own, side="left"), np.searchsorted(shingles, own, side="right")
        lengths = high - low
        rows = np.repeat(low - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(owner[rows], minlength=len(members))
        for g in np.flatnonzero(100 * overlap >= similar.percent * len(own)):
            for j in members[g]:
                if j < i and find(i) != find(j) and similar.links(own, sets[j]):
                    low_root, high_root = sorted((find(i), find(j)))
                    root[high_root] = low_root
    return [find(i) for i in range(len(sets))]


def _links_in_blocks(placed: DataFrame, texts: DataFrame, similar: Similarity) -> DataFrame:
    """Links ``(a, b)`` that connect what is linked within each block of ``placed`` (block, node)."""

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        roots = linked_sets(shingle_sets(table["text"], similar.words), similar)
        return pa.table({"a": nodes, "b": nodes[roots]})

    return placed.join(texts, "node").groupBy("block").applyInArrow(link, "a long, b long").where("a <> b")


def _shingle_rarity(documents: DataFrame, similar: Similarity) -> np.ndarray:
    """For each of ``COUNT_CELLS`` cells of shingles, how rare they are in all ``documents``: 8 for each halving.

    Every task counts its own documents' shingles; only sums of these counts are moved.
    """
    size = COUNT_CELLS // COUNT_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, dtype=np.int32)
        for batch in batches:
            for own in shingle_sets(batch["text"], similar.words):
                np.add.at(counts, own % np.uint64(COUNT_CELLS), 1)
        if counts.any():
            # The bytes of equal weight stand together, which compresses well.
            rows = [np.ascontiguousarray(c.view(np.uint8).reshape(-1, 4).T).tobytes() for c in counts.reshape(-1, size)]
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(rows)], ["part", "counts"])

    def rarity(table: pa.Table) -> pa.Table:
        total = np.zeros(size, dtype=np.int64)
        for counts in table["counts"]:
            total += np.ascontiguousarray(np.frombuffer(counts.as_py(), np.uint8).reshape(4, -1).T).view(np.int32)[:, 0]
        rare = np.clip(8 * np.log2((rows + 1) / np.maximum(total, 1)), 1, 255).astype(np.uint8)
        return pa.table({"part": table["part"][:1], "rarity": pa.array([rare.tobytes()], pa.binary())})

    rows = documents.count()
    counted = documents.select("text").mapInArrow(count, "part int, counts binary")
    found = counted.groupBy("part").applyInArrow(rarity, "part int, rarity binary").collect()
    return np.frombuffer(b"".join(bytes(r.rarity) for r in sorted(found)), dtype=np.uint8)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows).view(np.int64) if rows else [], pa.int64()))


def _described(documents: DataFrame, similar: Similarity) -> DataFrame:
    """``(doc_id, row, n_shingles, node, signatures, sketch)``, checkpointed; ``row`` is a hash of id and text."""
    fields = ["n_shingles", "node", "signatures", "sketch"]
    rarity = _shingle_rarity(documents, similar)

    def describe(column: pa.Array) -> pa.Array:
        sets = shingle_sets(column, similar.words)
        # Equal sets have equal sums. An empty set is no node.
        sums = mix(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)).view(np.int64)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        found = _lists([similar.signatures(s, rarity) for s in sets])
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(sums, mask=sizes == 0), found, _lists([sketch(s) for s in sets])], names=fields
        )

    kind = "struct<n_shingles:long,node:long,signatures:array<long>,sketch:array<long>>"
    rows = documents.select("doc_id", _row().alias("row"), "text")
    return with_fields(rows, struct_udf(describe, kind)("text"), fields).drop("text").checkpoint()


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _links_across_blocks(
    cut: DataFrame, links: DataFrame, signed: DataFrame, texts: DataFrame, similar: Similarity
) -> DataFrame:
    """Links between different blocks of one candidate group, given those within blocks.

    Most nodes of a large group are connected by now. Each node outside its
    group's largest component visits the other blocks in which some node of
    another component has one of its signatures.
    """
    joined = connected_components(links).withColumnRenamed("component", "joined")
    placed = cut.join(joined, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    counts = placed.groupBy("component", "joined").count()
    largest = counts.groupBy("component").agg(
        F.max_by("joined", F.struct("count", "joined")).alias("largest"), F.count(F.lit(1)).alias("pieces")
    )
    # Groups in one piece are done.
    placed = stored(placed.join(largest.where("pieces > 1"), "component").drop("pieces"), "open-groups")
    signs = signed.join(placed, "node").checkpoint()
    met = signs.select("signature", F.col("block").alias("to"), F.col("joined").alias("to_joined")).distinct()
    visits = (
        signs.where("joined <> largest")
        .join(met, "signature")
        .where("block <> to and joined <> to_joined")
        .select("node", F.col("to").alias("block"))
        .distinct()
        .checkpoint()
    )
    # Visitors come in parties of bounded size, each to its own copy of the block.
    parties = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).alias("parties"))
    guests = visits.join(parties, "block").select("node", "block", F.pmod(F.xxhash64("node"), "parties").alias("party"))
    hosts = placed.join(parties, "block").select(
        "node", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parties") - 1)).alias("party")
    )
    return _links_in_blocks(
        guests.unionByName(hosts).select("node", F.struct("block", "party").alias("block")), texts, similar
    )


def _new_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows without those whose node came earlier in the same task."""
    seen: set[int | None] = {None}
    for batch in batches:
        new = []
        for node in batch["node"].to_pylist():
            new.append(node not in seen)
            seen.add(node)
        yield batch.filter(pa.array(new, pa.bool_()))


def _shared_of_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(signature, node, first)`` for rows sorted by signature: each node but the first that has a signature.

    The first nodes of the task's first and last signature, which may go on
    in other tasks, come as well, with ``first`` equal to ``node``.
    """
    names = ["signature", "node", "first"]
    ends = []
    for batch in batches:
        signatures, nodes = batch["signature"].to_numpy(), batch["node"].to_numpy()
        if ends:
            # The last signature so far may go on.
            signatures, nodes = np.append(ends[-1][0], signatures), np.append(ends[-1][1], nodes)
        if not len(nodes):
            continue
        new = np.append(True, signatures[1:] != signatures[:-1])
        first = nodes[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        ends = [ends[0] if ends else (signatures[0], nodes[0]), (signatures[-1], first[-1])]
        later = nodes != first
        yield pa.RecordBatch.from_arrays([pa.array(c[later]) for c in (signatures, nodes, first)], names=names)
    if ends:
        signatures, nodes = (pa.array(column, pa.int64()) for column in zip(*ends, strict=True))
        yield pa.RecordBatch.from_arrays([signatures, nodes, nodes], names=names)


def _shared_signatures(described: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(signature, a, b)``, edges that connect all nodes with an equal signature, and ``(signature, node)`` of these.

    One shuffle sorts by signature and node, so a signature with very many
    nodes is spread over tasks, whose ends are then linked.
    """
    signed = described.select("node", "signatures").mapInArrow(_new_nodes, "node long, signatures array<long>")
    signed = signed.select(F.explode("signatures").alias("signature"), "node")
    in_order = signed.repartitionByRange("signature", "node").sortWithinPartitions("signature", "node")
    shared = stored(in_order.mapInArrow(_shared_of_sorted, "signature long, node long, first long"), "signatures")
    ends = shared.where("node = first").select("signature", F.col("node").alias("a"))
    across = ends.join(ends.groupBy("signature").agg(F.min("a").alias("b")), "signature")
    edges = shared.where("node <> first").select("signature", F.col("node").alias("a"), F.col("first").alias("b"))
    firsts = shared.select("signature", F.col("first").alias("node"))
    return edges.unionAll(across), shared.select("signature", "node").unionAll(firsts).distinct()


def _without_unlike(
    edges: DataFrame, signed: DataFrame, described: DataFrame, similar: Similarity
) -> tuple[DataFrame, DataFrame]:
    """The results of ``_shared_signatures`` without pairs that cannot link.

    A signature of few nodes is replaced by one for each pair of them that
    their sketches leave possible.
    """

    def possible(sizes_a: pa.Array, a: pa.Array, sizes_b: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), dtype=bool)
        lengths = np.stack([x.value_lengths().to_numpy(zero_copy_only=False) for x in (a, b)], axis=1)
        for own in np.unique(lengths, axis=0):
            rows = np.flatnonzero((lengths == own).all(axis=1))
            words = [x.take(pa.array(rows)).flatten().to_numpy().view(np.uint64).reshape(len(rows), -1) for x in (a, b)]
            out[rows] = similar.may_link(sizes_a.to_numpy()[rows], words[0], sizes_b.to_numpy()[rows], words[1])
        return pa.array(out)

    few = signed.groupBy("signature").count().where(F.col("count") <= FEW_NODES).select("signature").checkpoint()
    members = signed.join(few, "signature")
    pairs = members.toDF("signature", "a").join(members.toDF("signature", "b"), "signature").where("a < b")
    sketches = described.where("node is not null").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    pairs = pairs.select("a", "b").distinct().join(sketches.toDF("a", "size_a", "sketch_a"), "a")
    pairs = pairs.join(sketches.toDF("b", "size_b", "sketch_b"), "b")
    test = F.arrow_udf(possible, "boolean")("size_a", "sketch_a", "size_b", "sketch_b")
    pairs = pairs.where(test).select(F.xxhash64("a", "b").alias("signature"), "a", "b").checkpoint()
    ends = pairs.select("signature", F.explode(F.array("a", "b")).alias("node"))
    return (
        edges.join(few, "signature", "left_anti").unionByName(pairs),
        signed.join(few, "signature", "left_anti").unionAll(ends),
    )


def _linked_nodes(documents: DataFrame, described: DataFrame, similar: Similarity) -> DataFrame:
    """``(node, component)`` for the nodes that have a link."""
    # Candidate groups: nodes connected by equal signatures.
    edges, signed = _without_unlike(*_shared_signatures(described), described, similar)
    groups = connected_components(edges)

    # One text for each node that has a candidate.
    chosen = described.join(groups, "node").groupBy("node").agg(F.min("row").alias("row"))
    texts = matching(documents.select(_row().alias("row"), "text"), stored(chosen, "nodes"), "row")
    texts = stored(texts.select("node", "text").dropDuplicates(["node"]), "node-texts")

    # Groups are cut into blocks of bounded size. One node of a large group goes to all its blocks,
    # which connects them where it has links.
    sizes = groups.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_NODES).alias("blocks"), F.min_by("node", F.xxhash64("node")).alias("common")
    )
    block = F.struct("component", F.pmod(F.xxhash64("node"), "blocks").alias("part"))
    cut = groups.join(sizes, "component").select("node", "component", "blocks", block.alias("block")).checkpoint()
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part")
    common = (
        sizes.where("blocks > 1")
        .select(F.col("common").alias("node"), "component", parts)
        .select("node", F.struct("component", "part").alias("block"))
    )
    links = _links_in_blocks(cut.select("node", "block").unionAll(common).distinct(), texts, similar).checkpoint()
    large = cut.where("blocks > 1")
    if not large.isEmpty():
        links = links.unionAll(_links_across_blocks(large, links, signed, texts, similar))
    return connected_components(links)


def _components(documents: DataFrame, similar: Similarity) -> DataFrame:
    """``(doc_id, row, n_shingles, component)``; the component is null for a document without words."""
    ensure_reliable_checkpoints(documents.sparkSession)
    # The shingles of a batch of texts are held at once.
    with small_batches(documents.sparkSession):
        described = _described(documents, similar)
    linked = _linked_nodes(documents, described, similar)
    return described.join(linked, "node", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("component", "node").alias("component")
    )


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``documents``.

    Documents link if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included. No link is
    lost, and groups of any size are handled without forming all their pairs.
    Documents without text or words link with nothing and keep their own id.
    A row without ``doc_id`` gets the smallest id of its component, if any.
    """
    found = _components(documents, Similarity(words, percent))
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of ``jaccard_components``: the one with the smallest ``doc_id``.

    All documents without words stay. Rows equal in ``doc_id`` and ``text``
    are copies, of which one stays.
    """
    found = _components(documents, Similarity(words, percent))
    first = found.where("component is not null").groupBy("component").agg(
        F.min_by("row", F.struct("doc_id", "row")).alias("first")
    )
    stays = F.col("component").isNull() | (F.col("row") == F.col("first"))
    rows = found.join(first, "component", "left").groupBy(F.col("row").alias("_row"))
    # Most documents have no copy, and need no shuffle.
    copies = rows.agg(F.max(stays).alias("_stays"), F.count(F.lit(1)).alias("_rows")).where("not _stays or _rows > 1")
    copies = stored(copies.drop("_rows"), "copies")
    marked = documents.withColumn("_row", _row())
    if copies.count() > BROADCAST_KEYS:
        others = marked.join(copies, "_row", "left_anti")
    else:
        others = marked.join(F.broadcast(copies), "_row", "left_anti")
    chosen = matching(marked, copies.where("_stays"), "_row").drop("_stays").dropDuplicates(["_row"])
    return others.unionByName(chosen).drop("_row")
