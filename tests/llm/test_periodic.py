"""Periodic runs against a scan of every period."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from corpus_rows import SCHEMA, rows, words

from linewatch.llm import jobs, periodic


def plain_runs(w, min_words, repeats):
    found = {}
    for period in range(1, len(w) // repeats + 1):
        i = 0
        while i + period < len(w):
            start = i
            while i + period < len(w) and w[i] == w[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_words, repeats * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(w, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("tested", [3, 1 << 20])
def test_runs_of_small_alphabets(monkeypatch, tested):
    monkeypatch.setattr(periodic, "TESTED", tested)
    r = random.Random(tested)
    for _ in range(300):
        repeats, min_words = r.choice([2, 3, 4]), r.choice([1, 6])
        texts = [[r.choice("abcdef"[:r.choice([1, 2, 3, 6])]) for _ in range(r.randint(0, 40))] for _ in range(3)]
        texts.append(texts[0][:5] * 6 + texts[1])
        got = periodic.measure(pa.array([" ".join(w).encode() for w in texts], pa.binary()), min_words, repeats)
        for w, row in zip(texts, got.to_pylist()):
            want = plain_runs(w, min_words, repeats)
            assert [tuple(x.values()) for x in row["runs"]] == want
            assert row["collapsed"].decode() == collapsed(w, want)


def test_runs_of_documents(spark):
    data = rows() + [(200, "so " * 300_000 + "so", "", 0, ""), (201, "a b c " * 4 + "a b x", "", 0, "")]
    docs = spark.createDataFrame(data, SCHEMA)
    got = {r.doc_id: r for r in periodic.periodic_runs(docs, result="part").collect()}
    digests = {r.doc_id: r for r in jobs.run_digests(docs).collect()}
    assert len(got) == len(digests) == len(data)
    for i, text, *_ in data:
        w = words(text)
        want = plain_runs(w, 6, 4) if len(w) < 9_000 else [(0, len(w), 1)]
        assert (got[i].part.n_words, [tuple(x) for x in got[i].part.runs]) == (len(w), want)
        assert got[i].part.collapsed == collapsed(w, want)
        longest = min(want, key=lambda x: (-x[1], x[0], x[2])) if want else (None, None, None)
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *longest)
        assert d.exponent_milli == (1000 * longest[1] // longest[2] if want else None)
        assert d.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(collapsed(w, want).encode()).hexdigest()


def test_no_documents(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
