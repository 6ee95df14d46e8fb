"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from linewatch.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(texts, ratio=2):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in found.items() if n >= 3 and len(w) >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def made_up_texts():
    """Few letters, so that words have many neighbours, and a long chain of forms."""
    r = random.Random(7)
    pool = ["".join(r.choice("aAbé") for _ in range(r.randint(4, 9))) for _ in range(400)]
    texts = [r.choice(["  ", ", ", "\n"]).join(r.choice(pool) for _ in range(60)) for _ in range(120)]
    chain = " ".join(" ".join(["chained"[:7] + "x" * k] * (3 * 2 ** k)) for k in range(9))
    return texts + [chain, None, "", "١٢ 3", "once", "aaaaa" * 40, "Ærøskøbing ærøskøbing ÆRØSKØBING Ærøskøbinh " * 3]


def test_variants_equal_all_pairs(spark):
    data = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(data, "doc_id long, text string, word string")
    want = plain_variants([t for _, t, _ in data])
    assert max(n for _, _, n, *_ in want) > 8
    got = spelling.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    few = spark.createDataFrame([(1, "lonely words"), (2, None)], none.schema)
    assert spelling.spelling_variants(none).count() == spelling.spelling_variants(few).count() == 0
