"""Quality rules, decontamination, token counts and packing against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import SCHEMA, lower, rows, words
from tokenizers import Tokenizer

from linewatch.llm import packing, repetition, tokens, winnowing


def in_repeats(w, size):
    places = defaultdict(list)
    for i in range(len(w) - size + 1):
        places[tuple(w[i:i + size])].append(i)
    return {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + size)}


def test_repetition_figures(spark):
    data = rows() + [(100, "a b\na b\n\n\na b \n# *$", "", 0, ""), (101, "so " * 500, "", 0, "")]
    got = repetition.quality_rules(spark.createDataFrame(data, SCHEMA), result="n_words").collect()
    for row, (_, text, *_) in zip(sorted(got, key=lambda r: r.doc_id), data):
        w, q = words(text), row.n_words
        lines = [x for x in (text or "").split("\n") if words(x)]
        three, long_ = in_repeats(w, 3), in_repeats(w, repetition.MIN_REPEAT)
        assert (q.n_words, q.word_chars, q.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert q.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert (q.n_repeat_words, q.repeated_words) == (len(three), len(long_))
        assert q.base_failed == (len(w) < 50 or 100 * len(three) > 50 * len(w))
        longest = next((n for n in range(len(w), 7, -1) if in_repeats(w, n)), 0) if len(w) < 1000 else 0
        assert q.longest_repeat == longest


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_leaks_equal_every_window(spark, block_bytes):
    data, pattern = rows(), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    split = {i: words(lower(t), pattern) for i, t, *_ in data}
    items = [(str(i), " ".join(split[k][4:4 + n])) for i, (k, n) in enumerate(
        [(20, 30), (21, 10), (22, 4), (23, 1), (33, 40), (34, 12)])] + [("none", None), ("empty", "-"), ("8", "not there at all")]
    got = winnowing.find_leaks(spark.createDataFrame(data, SCHEMA), spark.createDataFrame(
        items, "item_id string, text string"), block_bytes=block_bytes).collect()
    for row in got:
        w, hit, found = split[row.doc_id], set(), set()
        for name, text in items:
            item = words(lower(text), pattern)
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            at = [i for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in windows]
            hit |= {k for i in at for k in range(i, i + n)}
            found |= {name} if at else set()
        q = row.leaks
        assert (q.n_words, q.n_hit, q["items"]) == (len(w), len(hit), sorted(found))
        assert {k for s in q.spans for k in range(s.first, s.last)} == hit


def odd_texts(n):
    r = random.Random(3)
    parts = ["'", "s", "t", "re", "ll", "'S", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u2003", "a", "Bé", "²", "9",
             ".", "!", "’", "中", "ا", "😀", "<|endoftext|>", "\x00", "word"]
    return ["".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(n)]


def test_token_counts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(tokens.default_path())
    data = [t for _, t, *_ in rows()] + odd_texts(3000)
    got = tokens.count_tokens(spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")).collect()
    want = tokenizer.encode_batch([t or "" for t in data], add_special_tokens=False)
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(e.ids) for i, e in enumerate(want)}


def test_packed_windows_give_back_all_ids(spark):
    tokenizer = Tokenizer.from_file(tokens.default_path())
    data = list(enumerate([t for _, t, *_ in rows()] + odd_texts(300)))
    got = packing.pack(spark.createDataFrame(data, "doc_id long, text string").coalesce(2), capacity=64).collect()
    pieces, windows = defaultdict(dict), defaultdict(dict)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id][r.start] = ids
        windows[r.sequence_id][r.offset] = r.length
    for i, text in data:
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [x for _, p in sorted(pieces[i].items()) for x in p] == whole
    for w in windows.values():
        at = 0
        for offset, length in sorted(w.items()):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in got) / (64 * len(windows)) > 0.93


def test_windows_differ_little():
    sizes = np.random.default_rng(1).integers(1, 250, 900)
    sets = packing.deal(sizes, 1024)
    loads = [int(sizes[s].sum()) for s in sets]
    assert sorted(i for s in sets for i in s) == list(range(900))
    assert max(loads) <= 1024 and max(loads) - min(loads) < 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert packing.pack(none).count() == tokens.count_tokens(none).count() == 0
    assert repetition.quality_rules(none).count() == winnowing.find_leaks(none, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], none.schema)
    assert winnowing.find_leaks(one, items).first().leaks.n_hit == 0
