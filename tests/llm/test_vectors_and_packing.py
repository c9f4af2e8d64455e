"""Whitening, vector codes and packing, against brute force on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanflow.llm import packing, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component string"
NAN, INFINITY = float("nan"), float("inf")


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)], SCHEMA)


def made_up(n: int, width: int, seed: int = 1) -> list:
    """Stretched random vectors with repeats, and rows that count for nothing."""
    draw = np.random.default_rng(seed)
    rows = (draw.standard_normal((n, width)) * np.arange(1, width + 1)).astype(np.float32).tolist()
    return [*rows, rows[0], rows[0], None, [None] * width, [NAN] * width, [INFINITY] + [0.0] * (width - 1)]


def centred(vectors, n: int) -> np.ndarray:
    x = np.floor(1024 * np.array(vectors[:n], np.float64))
    return x - x.mean(axis=0)


def test_whitening_equals_that_of_all_vectors(spark):
    vectors = made_up(200, 12)
    n = 202
    rows = whitening.whiten(table(spark, vectors), components=5).collect()
    assert len(rows) == n * 5 and {r.n for r in rows} == {n}
    x = centred(vectors, n)
    variances, along = np.linalg.eigh(x.T @ x / n)
    variances, along = variances[::-1], along[:, ::-1]
    found = np.zeros((n, 5))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-12)
        assert r.identity_error < 1e-12
        assert r.deviation == pytest.approx((n * n) * (x[r.vec_id] ** 2).sum(), rel=1e-12)
    expected = x @ along[:, :5] / np.sqrt(variances[:5])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-9


def test_whitening_of_equal_variances_and_flat_directions(spark):
    # Both first directions have the same variance and the third has none.
    square = [[1.0, 1.0, 5.0], [-1.0, 1.0, 5.0], [1.0, -1.0, 5.0], [-1.0, -1.0, 5.0]]
    rows = whitening.whiten(table(spark, square)).collect()
    assert {r.component for r in rows} == {1, 2} and {r.explained for r in rows} == {0.5}
    assert max(r.identity_error for r in rows) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).collect() == []


def test_whitening_takes_short_and_huge_vectors(spark):
    rows = whitening.whiten(table(spark, [[1e12], [1.0, 2.0], [3.0, 1.0], []])).collect()
    assert {r.vec_id for r in rows} == {0, 1, 2, 3} and max(r.identity_error for r in rows) < 1e-9


def test_characteristic_polynomial_and_roots(spark):
    draw = random.Random(2)
    half = [[draw.randrange(-(10**9), 10**9) for _ in range(7)] for _ in range(5)]
    # Of 7 rows but rank 5, so two roots are 0.
    rows = [[sum(r[i] * r[j] for r in half) for j in range(7)] for i in range(7)]
    found = whitening.characteristic_polynomial(spark, rows)
    assert found[:2] == [0, 0] and found[2] != 0 and found[7] == 1 and found[6] == -sum(rows[i][i] for i in range(7))
    roots = whitening.largest_roots(found, 7)
    assert [float(x) for x in roots] == pytest.approx(sorted(np.linalg.eigvalsh(np.array(rows, float)))[:1:-1], rel=1e-6)
    along = whitening.null_vectors(rows, roots)
    assert np.abs(np.array(rows, float) @ along / np.array([float(x) for x in roots]) - along).max() < 1e-6


def plain_codes(vectors: dict, parts: int, size: int, rounds: int):
    """Nearest entries by comparing every part with every entry, in Python's own integers."""
    split = {k: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for k, v in vectors.items()}
    width = len(next(iter(split.values()))) // parts
    split = {k: [v[i * width : (i + 1) * width] for i in range(parts)] for k, v in split.items()}
    books = [[split[k][p] for k in sorted(split)[:size]] for p in range(parts)]

    def nearest(part, book):
        errors = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return errors.index(min(errors)), min(errors)

    for _ in range(rounds):
        for p in range(parts):
            groups: dict[int, list] = {}
            for v in split.values():
                groups.setdefault(nearest(v[p], books[p])[0], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[e])] if e in groups else old for e, old in enumerate(books[p])]
    found = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in split.items()}
    return {k: (bytes(e for e, _ in f), sum(d for _, d in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("size,scale", [(8, 1.0), (500, 1.0), (8, 1e9)])
def test_vector_codes_equal_those_of_all_comparisons(spark, size, scale):
    vectors = [v and [x and x * scale for x in v] for v in made_up(150, 8)]
    # Ties: many parts lie between two entries.
    vectors += [[float(i % 3)] * 8 for i in range(30)]
    coded, books = vector_codes.encode(table(spark, vectors), parts=4, size=size, rounds=2, keep=["label", "component"])
    expected, expected_books = plain_codes({i: v for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}, 4, size, 2)
    assert coded.columns == ["vec_id", "label", "component", "code", "error"]
    limit = lambda error: error if error < 2**63 else None
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == {k: (c, limit(e)) for k, (c, e) in expected.items()}
    assert books == expected_books


@pytest.mark.parametrize("vectors,codes", [([], 0), ([None], 0), ([[]], 1), ([[1.0], [1.0, 2.0, 3.0]], 2)])
def test_vector_codes_of_few_and_short_vectors(spark, vectors, codes):
    coded, books = vector_codes.encode(table(spark, vectors))
    assert [r.error for r in coded.collect()] == [0] * codes and len(books) == 16


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "byte_bpe_50k.tiktoken")


def check_packing(rows, texts: dict, files, limit: int) -> int:
    """Every token in one piece, in order, sequences without gaps; returns the padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert ids
        pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert set(pieces) == set(texts)
    for doc, found in pieces.items():
        expected = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        at = 0
        for start, ids, tokens in sorted(found):
            assert start == at and ids == expected[at : at + len(ids)] and tokens == len(expected)
            at += len(ids)
        assert at == len(expected)
    padding = 0
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= limit
        padding += 0 if at & (at - 1) == 0 else limit - at
    return padding


def made_up_texts() -> dict:
    draw = random.Random(4)
    sentence = lambda: " ".join(draw.choice(["stone", "river", "Überfluss", "light", "12"]) for _ in range(draw.randint(2, 30))) + draw.choice([". ", "!\n", " "])
    texts = {i: "".join(sentence() for _ in range(draw.randint(0, 60))) for i in range(60)}
    return texts | {100: None, 101: "", 102: "x" * 20_000, 103: " " * 20_000 + "end", 104: "a <|endoftext|> b", 105: texts[5], 106: "one two three " * 20_000}


@pytest.mark.parametrize("limit,stretch", [(256, packing.STRETCH), (2048, 3000)])
def test_packing_keeps_every_token_with_little_padding(spark, files, limit, stretch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 7) for k, t in texts.items()], "doc_id long, text string, offset int").coalesce(2)
    rows = packing.pack(docs, *files, end_id=1, limit=limit, stretch=stretch).collect()
    total = sum(len(bytes(r.ids)) // 4 for r in rows)
    assert check_packing(rows, texts, files, limit) < total * 0.05


def test_packing_of_nothing(spark, files):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), *files, end_id=1).collect() == []


def test_cuts_are_the_cheapest():
    def cheapest(places, costs, limit):
        best = {0: 0}
        for j in range(1, len(places)):
            steps = [(places[j] - places[i], best[i]) for i in range(j) if places[j] - places[i] <= limit]
            padding = lambda n: 0 if n & (n - 1) == 0 else limit - n
            best[j] = min(before + padding(n) for n, before in steps) + costs[j] + packing.SEQUENCE
        return best[len(places) - 1]

    draw = random.Random(5)
    for _ in range(50):
        places = np.cumsum([0] + [draw.randint(1, 12) for _ in range(60)])
        costs = np.array([draw.choice([0, 8, 32]) for _ in places])
        chain = packing.best_cuts(places, costs, 32)
        assert chain[0] == 0 and chain[-1] == places[-1]
        paid = dict(zip(places.tolist(), costs.tolist()))
        steps = [b - a for a, b in zip(chain, chain[1:])]
        assert max(steps) <= 32
        spent = sum(paid[p] + packing.SEQUENCE for p in chain[1:]) + sum(0 if n & (n - 1) == 0 else 32 - n for n in steps)
        assert spent == cheapest(places.tolist(), costs.tolist(), 32)
