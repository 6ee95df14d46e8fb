"""Best-fit packing against placing one piece after another, and a round trip of all ids."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from corpus_rows import SCHEMA, rows
from tokenizers import Tokenizer

from linewatch.llm import best_fit


def gapless(windows, capacity):
    for slots in windows.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= capacity


def test_plan_equals_one_by_one():
    r = random.Random(2)
    for _ in range(500):
        capacity = r.choice([5, 16, 40])
        lengths = [r.randint(1, capacity) for _ in range(r.randint(0, 60))]
        room = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, x in enumerate(room) if x >= length]
            if not fits:
                room.append(capacity)
            room[min(fits, key=lambda i: room[i]) if fits else -1] -= length
        windows, taken = defaultdict(list), []
        for length, rank, items, each, window, offset in best_fit.plan(np.bincount(lengths, minlength=capacity + 1), capacity):
            for k in range(items):
                taken.append((length, rank + k))
                windows[window + k // each].append((offset + k % each * length, length))
        assert sorted(taken) == sorted((x, k) for x in set(lengths) for k in range(lengths.count(x)))
        assert len(windows) == len(room)
        gapless(windows, capacity)


def test_windows_give_back_all_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["Don't STOP<|endoftext|>now", "é é \x85x\xa0y z", "ΌΣΟΣ ß İ", "\x00 \x1c", "了不起 ١٢"]
    data = rows() + [(500 + i, t, "", 0, "") for i, t in enumerate(odd + ["again"] * 300)]
    docs = spark.createDataFrame(data, SCHEMA).repartition(5)
    got = best_fit.pack_best_fit(docs, capacity=64).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == 64 * r.piece
        pieces[r.doc_id].append((r.piece, ids))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in data:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [best_fit.END_ID]
        assert sorted(pieces[i]) == [(k, ids[64 * k:64 * k + 64]) for k in range(-(-len(ids) // 64))]
    gapless(windows, 64)
    assert len(windows) <= 1 + -(-sum(r.length for r in got) // 64)


def test_no_documents(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string")).count() == 0
