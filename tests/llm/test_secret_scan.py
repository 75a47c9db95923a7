"""Secret patterns, and secrets that only the network finds. All credentials here are made up for the test."""

import random
import re

import numpy as np

from vitrine.llm import secret_scan
from vitrine.llm.secret_scan import find_secrets, pattern_spans, train_secret_network


def plain_spans(text):
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_patterns_match_their_plain_form():
    rng = random.Random(3)
    parts = ["password", "PassWd", "api_key", "apikey", "toKen", "token", "secret", " ", "  ", ":", "=", '"', "'", "AKIA", "AKIAAKIA"]
    parts += ["abcdef0123456789", "ABCD1234", "x", "é", "\n", "a1b2c3d4"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def made_up_documents(n=600):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = [rng.choice(["order", "the", "shipped", "invoice", "see", "page", "call"]) for _ in range(30)]
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        harmless = rng.choice([f"{rng.randint(10**7, 10**9)}", f"20{i % 90 + 10}-03-{i % 28:02d}", f"example.com/page/{i}", f"v{i}.12.8.55"])
        words.insert(5, harmless)
        if i % 2:
            words.insert(20, f'token = "{value}"')
        rows.append((i, " ".join(words)))
    return rows


def test_network_finds_secrets_without_a_telling_word(spark):
    network = train_secret_network(spark.createDataFrame(made_up_documents(), "doc_id long, text string"))
    assert network.threshold >= 0.5
    rng = random.Random(9)
    # One digit short of the pattern for hexadecimal strings, and no keyword.
    values = ["".join(rng.choice("0123456789abcdef") for _ in range(31)) for _ in range(40)]
    texts = [f"see the page {v} and call" for v in values] + [f"call {10**8 + i * 7919} on 2024-05-{i % 28:02d}" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.added_spans] for r in find_secrets(rows, network).collect()}
    right = [found[i] == [(13, 44, "other")] for i in range(40)]
    assert np.mean(right) >= 0.9
    assert not any(found[i] for i in range(40, 80))


def test_odd_rows_and_long_candidates(spark):
    network = train_secret_network(spark.createDataFrame(made_up_documents(), "doc_id long, text string"))
    long = "x1" * 200_000
    rows = [(1, None, 5), (2, "", 5), (3, "no secrets", 5), (4, f"a {long} b", 5), (None, "token: abcdefgh", 5)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, pattern_spans int"), network).collect()
    assert [len(r.pattern_spans) for r in found] == [0, 0, 0, 0, 1]
    assert found[4].pattern_spans[0] == (0, 15, "assign")
    assert find_secrets(spark.createDataFrame([], "text string"), None).count() == 0
    assert train_secret_network(spark.createDataFrame(rows, "doc_id long, text string, n int")) is None
    # Slices do not change what the network sees.
    row = secret_scan.encoded(long, 0, len(long))
    parts = network.margins(np.frombuffer(row, dtype=np.uint8), np.array([0]))
    short = secret_scan.encoded("x1" * 500, 0, 1000)
    assert np.allclose(parts, network.margins(np.frombuffer(short, dtype=np.uint8), np.array([0])))
