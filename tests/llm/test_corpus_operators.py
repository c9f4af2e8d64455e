"""Operators across documents, against brute force on small rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanflow.llm import embedding_dedup, mixing, ngram_join, substring_dedup
from loanflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(nodes, links) -> dict:
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


@pytest.fixture(scope="module")
def copies(spark) -> list[tuple[int, str | None]]:
    """Made-up texts with exact and near copies, passages in common, short and empty ones."""
    draw = random.Random(3)
    new = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage, rows = new(70), [None, "", " \n", "One two", "one TWO", "one two three"]
    for size in (8, 30, 120, 400):
        base = new(size)
        for edits in (0, 0, 1, 2, size // 40, size // 15, size // 8):
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(size)] = new(1)[0]
            rows.append(" ".join(words))
        rows.append(" ".join(new(20) + passage[: draw.randint(40, 70)] + new(20)))
    return [(i * 7 % 101, x) for i, x in enumerate(rows)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, i) for i in range(51, 60)] + [(7, 7), (90, 90), (58, 70)]
    links = [*links, *links[:5]]
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == groups({x for link in links for x in link}, links)


@pytest.mark.parametrize("words,threshold", [(3, 90), (5, 80)])
def test_similar_groups_are_those_of_all_pairs(spark, copies, words, threshold):
    docs = spark.createDataFrame([(*row, "x") for row in copies], "doc_id long, text string, component_id string")
    sets = {}
    for i, text in copies:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    found = ngram_join.similar_groups(docs, words=words, threshold=threshold).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(sets, linked)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_large_groups_have_the_same_links(spark, copies, monkeypatch):
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    found = [sorted(ngram_join.similar_groups(docs).collect())]
    monkeypatch.setattr(ngram_join, "LARGE_GROUP", 3)
    found.append(sorted(ngram_join.similar_groups(docs).collect()))
    assert found[0] == found[1]


def test_texts_that_only_share_a_passage_take_little_room(spark, scratch):
    """No shingles are kept of texts that can't link.  The texts are made up for the test."""
    draw = random.Random(5)
    new = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passage = new(300)
    docs = spark.createDataFrame([(i, " ".join(new(300) + passage)) for i in range(100)], "doc_id long, text string")
    before = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(scratch)
    try:
        assert ngram_join.similar_groups(docs).where("doc_id = component_id").count() == 100
    finally:
        spark.sparkContext.setCheckpointDir(before)
    kept = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(scratch) for name in names)
    assert kept < docs.agg(F.sum(F.length("text"))).first()[0]


@pytest.mark.parametrize("threshold", [60, 80, 90])
def test_linked_sets_share_an_index_entry(threshold):
    draw, allocation = np.random.default_rng(1), ngram_join.Allocation(threshold)
    for size in [*range(2, 40), 100, 333, 1000] * 3:
        left = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        removed = draw.integers(0, size // 5 + 1)
        right = np.unique(np.concatenate([left[removed:], draw.integers(0, 2**63, draw.integers(0, size // 5 + 1)).astype(np.uint64)]))
        common = len(np.intersect1d(left, right))
        union = len(left) + len(right) - common
        if 100 * common >= threshold * union and common < union:
            assert len(np.intersect1d(allocation.entries(left), allocation.entries(right)))


@pytest.mark.parametrize("threshold", [60, 80, 90])
def test_linked_sets_share_a_rare_entry(threshold):
    """Each set leaves out its most frequent entries, whatever the frequencies are."""
    draw, allocation = np.random.default_rng(2), ngram_join.Allocation(threshold)
    linked = 0
    for size in [*range(2, 40), 100, 333, 1000] * 3:
        left = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        removed = draw.integers(0, size // 5 + 1)
        right = np.unique(np.concatenate([left[removed:], draw.integers(0, 2**63, draw.integers(0, size // 5 + 1)).astype(np.uint64)]))
        common = len(np.intersect1d(left, right))
        union = len(left) + len(right) - common
        if 100 * common >= threshold * union and common < union:
            # The values themselves serve as frequencies: one order for both sets.
            kept = [{x for entries, spare, _ in allocation.spread_entries(s) for x in np.sort(entries)[spare:]} for s in (left, right)]
            assert kept[0] & kept[1]
            linked += 1
    assert linked


def test_passages_of_documents_with_columns_named_like_internal_ones(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, text, "c", "d"), (2, text, "c", "d")], "doc_id long, text string, _id string, _content string")
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r._id, r._content, r.n_removed) for r in found) == [(1, "a", "b", 0), (2, "c", "d", 60), (2, "c", "d", 60)]


def test_repeated_passages_are_cut_from_later_documents(spark, copies):
    rows = [*copies, copies[-1], (None, copies[-1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = {}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        w = WORD.findall(text or "")
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert len(found) == len(rows) and any(r.n_removed for r in found)
    for r in found:
        w = WORD.findall(r.text or "")
        cut = {k + j for k in range(len(w) - 49) if r.doc_id is not None and first[tuple(w[k : k + 50])] < r.doc_id for j in range(50)}
        assert (r.n_words, r.n_removed, r.kept_text) == (len(w), len(cut), " ".join(x for k, x in enumerate(w) if k not in cut))


def test_a_filter_on_removed_words_cuts_no_text_twice(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c")], "doc_id long, text string")
    substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_near_duplicate_embeddings(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.15 * draw.standard_normal(16)).tolist()) for i in range(1500)]
    rows += [(2000, rows[0][1]), (2001, None), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [1.0, None]), (2005, []), (2006, [1.0, 2.0]), (None, rows[1][1])]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    usable = [i for i, v in rows if i is not None and i <= 2000]
    units = np.array([v for i, v in rows if i is not None and i <= 2000], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    expected = groups(usable, [(usable[a], usable[b]) for a, b in np.argwhere(near) if a < b])
    assert {i: found[i].component_id for i in usable} == expected
    assert {i: found[i].n_links for i in usable} == dict(zip(usable, near.sum(1) - 1))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(2001, 2007))


def test_shortages_go_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "z", 1000), ("c", "u", 20)], "top string, name2 string, tokens long")
    found = mixing.leaf_budgets(supply, ["top", "name2"], {"top": {"a": 2.0}}, 400, 1).collect()
    # c can give 20 of its 100; a and b share the other 80 two to one; in a, y takes what x lacks.
    rest = 380 / 3
    assert {r.name2: pytest.approx(r.budget) for r in found} == {"x": 10, "y": 2 * rest - 10, "z": rest, "u": 20}


def test_leaves_of_weight_0_take_no_budget_from_others(spark):
    supply = spark.createDataFrame([("a", "x", 900), ("a", "y", 100), ("b", "y", 1000)], "domain string, source string, tokens long")
    found = mixing.leaf_budgets(supply, ["domain", "source"], {"source": {"x": 0.0}}, 1000, 1).collect()
    assert {(r.domain, r.source): round(r.budget) for r in found} == {("a", "y"): 100, ("b", "y"): 900}


def test_mix_keeps_to_budgets_and_repeats_whole_epochs(spark):
    rows = [(i, "t" * (4 * (i % 7 + 1)), "big" if i % 10 else "small", 9) for i in range(3000)] + [(None, None, None, 1), (5000, "", "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {}, budget_share=0.5, max_epochs=3)
    assert mixed.columns == docs.columns
    used = {r.source: r for r in mixed.groupBy("source").agg(F.sum(F.length("text") / 4).alias("n"), F.max("epoch").alias("epochs")).collect()}
    total = sum(i % 7 + 1 for i in range(3000))
    small = sum(i % 7 + 1 for i in range(0, 3000, 10))
    assert used["small"].epochs == 3 and used["small"].n == pytest.approx(min(3 * small, total / 4), abs=8)
    assert used["big"].n == pytest.approx(total / 2 - used["small"].n, abs=16)
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}, 0.5).isEmpty()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_groups(docs).isEmpty()
    assert substring_dedup.remove_repeated_passages(docs).isEmpty()
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
