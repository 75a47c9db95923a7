"""Operators on text corpora against brute force, on small texts made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm.components import connected_components, lowest_roots
from vitrine.llm.decontamination import benchmark_matches, without_benchmark
from vitrine.llm.hilbert_shards import hilbert_index, hilbert_shards, named_cell
from vitrine.llm.jaccard_join import (
    COUNT_CELLS,
    Similarity,
    _shared_signatures,
    _shingle_rarity,
    _without_unlike,
    jaccard_components,
    shingle_sets,
    sketch,
    without_near_copies,
)
from vitrine.llm.language import identify_language, train_language_model
from vitrine.llm.line_dedup import remove_repeated_lines
from vitrine.llm.linear_models import NgramCells, training_matrix
from vitrine.llm.personal_data import EntityField, find_personal_data, marked_tokens, pattern_spans, train_entity_field
from vitrine.llm.quality import judge_quality, train_quality_model
from vitrine.llm.repeated_bytes import remove_repeated_bytes
from vitrine.llm.suffix_order import suffix_array
from vitrine.llm.text_arrays import Texts, text_slices
from vitrine.llm.url_rules import DEFAULT_RULES, judge_urls
from vitrine.session import BATCH_SETTING, small_batches

SCHEMA = "doc_id long, text string"


def words(rng: random.Random, n: int, letters: str = "abcdefg") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randrange(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with exact and near copies, a repeated passage, and null, empty and repeated rows."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, 120)) for _ in range(12)]
    for k in range(6):
        copy = texts[k % 2].split(" ")
        copy[10 + 7 * k] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[3], None, "", " \n ", "one", "one", texts[4] + "\n" + texts[5]]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[6])]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_near_copies_form_components(corpus):
    rows, documents = corpus

    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return set(zip(*[own[k:] for k in range(3)], strict=False)) or ({tuple(own)} if own else set())

    sets = [shingles(text) for _, text in rows]
    pairs = [(i, i) for i in range(len(rows))]
    pairs += [(i, j) for i in range(len(rows)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) > 0]
    roots = lowest_roots(pairs)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[roots[i]] = min(doc_id, least.get(roots[i], doc_id))
    expected = sorted((str(d), len(sets[i]), least[roots[i]]) for i, (d, _) in enumerate(rows))
    found = jaccard_components(documents, words=3, percent=90).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == expected


def test_workers_get_small_batches_for_a_while(spark):
    rows = spark.range(0, 3000, 1, 1)
    size = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids), pa.int64()), "long")
    most = rows.select(size("id").alias("n")).agg(F.max("n"))
    with small_batches(spark, 100):
        assert rows.select(size("id").alias("n")).agg(F.max("n")).first()[0] == 100
    assert most.first()[0] == 3000


def test_results_of_pipeline_stages_are_computed_in_small_batches(spark):
    texts = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    size = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids), pa.int64()), "long")
    with small_batches(spark, 10_000):
        for stage in (corpus_pipeline.cut_repeated_lines, corpus_pipeline.keep_one_of_near_copies):
            spark.conf.set(BATCH_SETTING, "10000")
            found = stage(spark, texts, "")
            assert found.count() == 3000
            assert found.select(size("doc_id").alias("n")).agg(F.max("n")).first()[0] <= 250


def test_training_features_are_those_of_the_texts(corpus):
    _, documents = corpus
    cells = NgramCells()
    rows = documents.where("doc_id < 8 or text = ''").coalesce(1)
    x, target = training_matrix(rows, "doc_id", cells)
    texts = {r.doc_id: r.text for r in rows.collect()}
    assert len(target) == rows.count()
    for own, doc_id in zip(x, target, strict=True):
        ((_, text),) = text_slices(pa.array([texts[doc_id]]))
        assert (own == cells.features(text)[0]).all()


def test_one_near_copy_stays(corpus):
    kept = {r.doc_id for r in without_near_copies(corpus[1]).collect()}
    assert {0, 1, 3} <= kept
    assert not kept & {12, 13, 14, 15, 16, 17, 18}


@pytest.mark.parametrize(("percent", "known"), [(80, 0), (80, 0.3), (80, 0.9), (90, 0.5), (60, 1)])
def test_linked_sets_share_a_signature(percent, known):
    rng = np.random.default_rng(percent)
    similar = Similarity(5, percent)
    for size in [*range(2, 40), 100, 333, 1000, 5000]:
        for _ in range(5):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            # The most that may be missing, or replaced.
            missing = a[rng.permutation(len(a))[: max(1, len(a) * percent // 100 + (len(a) * percent % 100 > 0))]]
            swaps = size * (100 - percent) // (100 + percent)
            replaced = np.append(rng.permutation(a)[swaps:], rng.integers(0, 2**64, swaps, dtype=np.uint64))
            frequent = np.sort(a[rng.random(len(a)) < known])
            for b in np.unique(missing), np.unique(replaced):
                if len(b) and similar.links(a, b) and not np.array_equal(a, b):
                    assert len(np.intersect1d(similar.signatures(a, frequent), similar.signatures(b, frequent)))


def test_shingles_of_all_documents_are_counted(spark):
    rows = spark.range(6000).select(
        F.concat(F.lit("same "), F.when(F.col("id") % 2 == 0, "even").otherwise(F.col("id").cast("string"))).alias("text")
    )
    rarity = _shingle_rarity(rows.repartition(3), Similarity(1, 80))
    same, even, one = (s[0] % COUNT_CELLS for s in shingle_sets(pa.array(["same", "even", "5999"]), 1))
    assert (rarity[same], rarity[even]) == (1, 8)
    # Alone in its cell, or with very few others.
    assert rarity[one] > 80


def test_pairs_unlike_by_their_sketches_are_left_out(spark):
    rng = np.random.default_rng(4)
    similar = Similarity(5, 80)
    whole = np.unique(rng.integers(0, 2**64, 1200, dtype=np.uint64))
    sets = [whole[:300], whole[20:300], whole[:360], whole[200:500], whole[290:1200]]
    rows = [(i, len(s), [int(x) for x in sketch(s).view(np.int64)], [7, 8 + i // 3]) for i, s in enumerate(sets)]
    described = spark.createDataFrame(rows, "node long, n_shingles long, sketch array<long>, signatures array<long>")
    edges, signed = _without_unlike(*_shared_signatures(described), described, similar)
    linked = {(i, j) for j in range(5) for i in range(j) if similar.links(sets[i], sets[j])}
    assert {(r.a, r.b) for r in edges.collect()} == linked == {(0, 1), (0, 2)}
    assert {r.node for r in signed.collect()} == {0, 1, 2}


def test_equal_signatures_connect_across_tasks(spark):
    described = [(node, [7, node % 10 + 100, node + 1000]) for node in range(3000)] + [(5000, [8]), (None, [])]
    described = spark.createDataFrame(described, "node long, signatures array<long>").repartition(3)
    edges, signed = _shared_signatures(described)
    assert signed.where('signature = 7').count() == 3000
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(n, 0) for n in range(3000)}


def test_components_in_rounds(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 110)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").coalesce(1), last_edges=8)
    assert {r.node: r.component for r in found.collect()} == lowest_roots([e for e in edges if e[0] != e[1]])


def test_repeated_bytes(corpus):
    rows, documents = corpus
    data = [(text or "").encode() for _, text in rows]
    places = {}
    for text in data:
        for k in range(len(text) - 199):
            places[text[k : k + 200]] = places.get(text[k : k + 200], 0) + 1
    expected = []
    for (doc_id, _), text in zip(rows, data, strict=True):
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 199):
            if places[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected.append((str(doc_id), int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = remove_repeated_bytes(documents).collect()
    assert sorted((str(r.doc_id), r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)


def test_suffix_array():
    rng = random.Random(2)
    for _ in range(300):
        text = rng.choices(range(3), k=rng.randrange(25))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_lines(spark):
    rows = [(1, "a\nb\n\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "k\nk\nk\nk\nk"), (4, "a\nb"), (5, None), (6, "")]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {
        1: ("a\nb\n\nc\nd", 0),
        2: ("x\ny", 3),
        3: ("k\nk\nk", 2),
        4: ("a\nb", 0),
        5: (None, 0),
        6: ("", 0),
    }


def test_benchmark_items_in_long_documents(spark):
    rng = random.Random(3)
    items = [(k, " ".join(words(rng, n))) for k, n in enumerate([5, 9, 20, 60])] + [(9, "too short"), (10, None)]
    texts = [" ".join([*words(rng, 3000), item or "", *words(rng, 500)]) for _, item in items[:4]]
    documents = spark.createDataFrame([*enumerate([*texts, " ".join(words(rng, 900)), None, ""])], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(documents, benchmark).collect()} == {(k, k) for k in range(4)}
    assert {r.doc_id for r in without_benchmark(documents, benchmark).collect()} == {4, 5, 6}
    assert benchmark_matches(documents, benchmark.limit(0)).count() == 0


def test_patterns_and_joined_tokens(spark):
    text = "Mail a.b@x.example or 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111. +1 (202) 555-0123 ok"
    assert [(kind, text[a:b]) for a, kind, b in pattern_spans(text)] == [
        (0, "a.b@x.example"),
        (1, "10.0.0.25"),
        (2, "4111 1111 1111 1111"),
        (3, "+1 (202) 555-0123"),
    ]
    documents = spark.createDataFrame([(1, text), (2, None), (3, "no data"), (4, "")], SCHEMA)
    found = find_personal_data(documents, train_entity_field(documents)).collect()
    assert {r.doc_id: len(r.pattern_spans) for r in found} == {1: 4, 2: 0, 3: 0, 4: 0}


def test_a_number_is_recognised_in_all_its_repeats():
    # A made-up number, once in full and then in part.
    text = "Call +1 (202) 555-0123 today. " + "Or again 555-0123 then. " * 40
    tokens = marked_tokens(text, pattern_spans(text))
    field = EntityField(np.zeros((768, 5)), np.array([1.0, -3, -3, -3, -3]), agreement=5.0)
    beliefs = field.beliefs(tokens)
    assert len(beliefs) == 43
    assert (beliefs[:, 4] > 0.95).all()


def test_quality_is_learned(spark):
    rng = random.Random(4)
    texts = [" ".join(w + "#" * (k % 2) for w in words(rng, 80)) for k in range(200)]
    documents = spark.createDataFrame([*enumerate([*texts, None, "few words"])], SCHEMA)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(100)], "doc_id long, quality int")
    judged = judge_quality(documents, train_quality_model(documents, labels)).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(0, 200, 2))
    untrained = judge_quality(documents, train_quality_model(documents, labels.limit(0)))
    assert untrained.where("kept").count() == 200


def test_toxic_texts_are_rejected(spark):
    rng = random.Random(8)
    # Made-up texts, all of good quality; every fourth holds two insults.
    texts = [" ".join([*words(rng, 80), *["idiot", "scum"] * (k % 4 == 0)]) for k in range(400)]
    documents = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(200)], "doc_id long, quality int, toxic int")
    judged = judge_quality(documents, train_quality_model(documents, labels)).collect()
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 400, 4))


def test_language_is_learned(spark):
    rng = random.Random(6)
    letters = ["abcdef", "ghijkl", "mnopqr"]
    rows = [(k, " ".join(words(rng, 30, letters[k % 3])), "xyz"[k % 3]) for k in range(150)]
    known = spark.createDataFrame(rows[:90], SCHEMA + ", lang string")
    asked = spark.createDataFrame([r[:2] for r in rows[90:]] + [(900, None), (901, "12 34")], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_language(asked, train_language_model(known)).collect()}
    assert found == {r[0]: r[2] for r in rows[90:]} | {900: "und", 901: "und"}


def test_every_language_gives_training_texts(spark):
    # Ordered by language, and the first has a hundred times the rows of the others.
    kinds = [("x", "abcdefgh", 0, 40_000), ("y", "ijklmnop", 40_000, 40_400), ("z", "qrstuvwx", 40_400, 40_800)]
    known = None
    for lang, letters, start, end in kinds:
        text = F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789abcdef", letters * 2)
        rows = spark.range(start, end, 1, 1).select(F.regexp_replace(text, "(.{4})", "$1 ").alias("text"), F.lit(lang).alias("lang"))
        known = known.union(rows) if known else rows
    model = train_language_model(known.coalesce(1), rows_per_language=3)
    rng = random.Random(7)
    asked = [(k, " ".join(words(rng, 30, kinds[k % 3][1]))) for k in range(60)]
    found = identify_language(spark.createDataFrame(asked, SCHEMA), model).collect()
    assert {(r.doc_id % 3, r.lang_pred) for r in found} == {(0, "x"), (1, "y"), (2, "z")}


def test_more_than_200_languages_are_learned(spark):
    rng = random.Random(9)
    rows = [(k, " ".join(words(rng, 12, "abcdefghijklmnopqrstuvwxyz") * 3), f"l{k}") for k in range(220)]
    known = spark.createDataFrame(rows, SCHEMA + ", lang string")
    found = identify_language(known.drop("lang"), train_language_model(known)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {k: lang for k, _, lang in rows}


def test_url_rules(spark):
    urls = {
        "http://a.example.net/en/1?q": ("example.net/en/", "allow"),
        "http://EXAMPLE.net/fr": ("net/", "block"),
        "https://notexample.com/de/": (None, "allow"),
        "https://m.example.com/de/x": ("example.com/de/", "block"),
        "http://net": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, rule string")
    found = judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, host string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == urls


def test_hilbert_curve_and_shards(spark):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    path = cells.select("x", "y", hilbert_index([F.col("x"), F.col("y")], 3).alias("i")).orderBy("i").collect()
    assert [r.i for r in path] == list(range(64))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(path, path[1:], strict=False))
    rows = spark.range(37).withColumn("lang", F.when(F.col("id") % 3 > 0, "en"))
    found = hilbert_shards(rows, [named_cell(F.col("lang")), F.col("id")], shards=5, key="id").collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(5)}
    assert all(own == list(range(len(own))) and len(own) in (7, 8) for own in slots.values())


def test_crafted_lines_have_different_hashes(spark):
    # Made up to collide: two letters in Thue-Morse order, and in the opposite one.
    a = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    b = a.translate(str.maketrans("ab", "ba"))
    texts = Texts(np.frombuffer((a + b + a).encode(), dtype=np.uint8), np.array([0, 1024, 2048, 3072]))
    first, second, third = texts.hashes(np.array([0, 1024, 2048]), np.array([1024, 2048, 3072]))
    assert first == third != second
    rows = spark.createDataFrame([(1, f"{a}\n{a}1\n{a}2"), (2, f"{b}\n{b}1\n{b}2")], "doc_id long, text string")
    assert [r.removed_lines for r in remove_repeated_lines(rows).collect()] == [0, 0]
    assert {r.component_id for r in jaccard_components(rows, words=3, percent=90).collect()} == {1, 2}


def test_long_numbers_in_addresses():
    text = "0" * 5000 + "1.1.1.1"
    assert pattern_spans(text)[0] == (0, 1, len(text))


def test_texts_without_repeated_lines_need_no_python_to_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (3, "e\nf\ng")], "doc_id long, text string")
    cut = remove_repeated_lines(docs)
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("ArrowEvalPython")
    assert sorted(map(tuple, cut.collect())) == [(1, "a\nb\nc", 0), (2, "d", 3), (3, "e\nf\ng", 0)]
