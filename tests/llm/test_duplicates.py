"""Repeated passages and near-duplicates against plain statements of the rules."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from corpus_rows import SCHEMA, lower, rows, texts, words

from linewatch.llm import near_copies, substrings
from linewatch.llm.components import components


def kept_words(all_texts, size):
    split = [words(t) for t in all_texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1
                for k in range(i, i + size)}
        out.append((len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    return out


@pytest.mark.parametrize("size", [1, 2, 5, 12, 35])
def test_repeated_passages_are_cut(spark, size):
    data = rows()
    got = substrings.drop_repeats(spark.createDataFrame(data, SCHEMA), passage_words=size).collect()
    want = kept_words([t for _, t, *_ in data], size)
    assert len(got) == len(data)
    for r in got:
        assert (r.n_words, r.n_removed, words(r.text)) == want[r.doc_id]
        assert (r.text is None) == (data[r.doc_id][1] is None) and (r.part, r.id) == (7, "x")


def test_cover_reaches_every_distance():
    for period, cover in substrings.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def groups(all_texts, size, percent):
    sets = []
    for t in all_texts:
        w = words(lower(t))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), g) for s, g in zip(sets, label)]


@pytest.mark.parametrize("size, block", [(2, 150), (5, 150), (2, 1 << 20)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)  # clusters span several blocks, or one
    data = rows()
    got = near_copies.near_copies(spark.createDataFrame(data, SCHEMA), shingle_words=size).collect()
    want = groups([t for _, t, *_ in data], size, 80)
    assert {r.id: (r.n_shingles, r.component) for r in got} == dict(enumerate(want))
    assert all(r.kept == (r.id == r.component) for r in got)
    assert len({r.component for r in got}) < len(data) - 8


def test_no_documents_and_no_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies.near_copies(none).count() == substrings.drop_repeats(none).count() == 0
    odd = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], none.schema)
    assert sorted(((r.id, r.component, r.kept) for r in near_copies.near_copies(odd).collect()), key=str) == [
        (3, 3, True), (3, 3, True), (None, None, True)]


def test_components_equal_union_find(spark):
    r = random.Random(5)
    edges = [(i, i + 1) for i in range(40, 60)] + [(r.randrange(40), r.randrange(40)) for _ in range(25)]
    label = {x: x for e in edges for x in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = {row.id: row.label for row in components(spark.createDataFrame(edges + [(None, 1)], "a long, b long")).collect()}
    assert got == {x: m for x, m in label.items() if x != m}


def test_texts_are_made_alike():
    assert texts() == texts()
