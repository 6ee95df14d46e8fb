"""Classifiers by their accuracy on texts they did not learn from, url rules and chat formats."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linewatch.llm import chat, line_quality, toxicity, urls
from linewatch.llm.crf import Chain, _messages
from linewatch.llm.templates import TemplateError, compile_template, fold, parse


def test_marginals_equal_all_paths():
    r = np.random.default_rng(2)
    bounds, tie = np.array([0, 4, 4, 5]), r.normal(size=3)
    odds = np.exp(r.normal(size=5))
    forward, backward = _messages(odds, bounds, tie)
    got = forward * backward / (1 + forward * backward)
    weights, total = np.zeros(4), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        w = np.prod([odds[i] ** s for i, s in enumerate(path)])
        w *= np.exp(sum({(0, 0): 0, (0, 1): tie[0], (1, 0): tie[1], (1, 1): tie[2]}[p] for p in zip(path, path[1:])))
        total += w
        weights += w * np.array(path)
    assert np.allclose(got[:4], weights / total) and np.isclose(got[4], odds[4] / (1 + odds[4]))


def corpus(seed):
    """Made-up labelled texts: toxic ones hold words of a made-up lexicon, poor ones lines of symbols."""
    r, out = random.Random(seed), []
    for i in range(500):
        toxic, poor = i % 5 == 0, i % 4 == 0
        line = lambda: " ".join(r.choice("river stone green walks under seven lamps often".split()) + r.choice("abcdefgh")
                                for _ in range(12))
        lines = [line() for _ in range(6)]
        if poor:
            lines[1:] = ["| ".join(f"{w}##" for w in x.split()) for x in lines[1:]]
        if toxic:
            lines[3] += " grumblo " + r.choice(["vexnit", "vexnitter", "vexnitsome"])
        out.append((i, "\n".join(lines), int(toxic), int(not poor)))
    return out


def test_learned_scores_hold_on_new_texts(spark):
    data = corpus(1) + [(900, None, None, None), (901, "", None, None), (902, " \n", None, None)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _, _ in data], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in data if i % 3], "doc_id long, toxic int, quality int")
    bad = toxicity.score_toxicity(docs, labels).collect()
    good = line_quality.score_quality(docs, labels).collect()
    assert len(bad) == len(good) == len(data)
    truth = {i: (a, b) for i, _, a, b in data if i % 3 == 0 and a is not None}
    assert np.mean([(r.toxicity.score >= 0.7) == truth[r.doc_id][0] for r in bad if r.doc_id in truth]) > 0.97
    assert np.mean([(r.score >= 0.7) == truth[r.doc_id][1] for r in good if r.doc_id in truth]) > 0.97
    for r in bad:
        spans = [r.text.encode()[s.first:s.last].decode() for s in r.toxicity.spans]
        assert all(s.startswith(("grumblo", "vexnit")) for s in spans)
    assert all(0 <= r.score <= 1 for r in good)


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert all(r.toxicity.score < 0.1 for r in toxicity.score_toxicity(docs, labels).collect())
    assert len({r.score for r in line_quality.score_quality(docs, labels).collect()}) == 1


def test_chain_learns_neighbours():
    r = np.random.default_rng(4)
    states = np.repeat(r.integers(0, 2, 400), 5).astype(float)
    x = np.stack([np.ones(2000), states + r.normal(0, 0.7, 2000)], 1)
    chain = Chain.fit(x, np.arange(0, 2001, 5), states)
    assert ((chain.marginals(x, np.arange(0, 2001, 5)) > 0.5) == states).mean() > 0.9


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_url_rules(spark):
    cases = [("HTTP://WWW.Example.COM/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
             ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
             ("http://a.net/es/#b", "a.net", "/es/", "net/es/", "block"), ("http://a.com", "a.com", "", None, None),
             ("http://a.com?q=/en/", "a.com", "", None, None), ("no scheme.com/", "", "", None, None),
             (None, "", "", None, None), ("", "", "", None, None), ("x://y://z/", "y:", "//z/", None, None)]
    rows = [(i, c[0], "old") for i, c in enumerate(cases)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), RULES).collect()
    for r in got:
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_trees_learn_the_form_of_blocked_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "TREES", 5)
    r = random.Random(1)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    rows = [(i, f"http://a{i}.com/page" if i % 2 else f"http://a{i}.net/es/{digits(20)}?a=1&b=2") for i in range(200)]
    rows += [(1000, f"http://new.org/page"), (1001, f"http://new.org/de/{digits(20)}?a=3&b=4")]
    got = {x.page_id: x.verdict for x in urls.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert (got[1000], got[1001]) == ("allow", "block")


def test_chat_round_trip(spark):
    # Made-up turns whose texts hold the control strings of the format.
    r = random.Random(2)
    parts = [*chat.CONTROLS, "\\", "<", "/s>", "[", "INST]", "x", "\n", "é"]
    text = lambda: "".join(r.choice(parts) for _ in range(r.randint(0, 9)))
    turns = [(c, t, r.choice(["user", "assistant", "", "[INST]"]), text()) for c in range(60) for t in range(r.randint(1, 6))]
    turns += [(99, 0, None, None), (99, 0, "assistant", None), (99, None, "user", "first")]
    made = chat.format_conversations(spark.createDataFrame(
        [(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, formatted string"))
    for row in chat.read_back(made).collect():
        own = sorted(((t is not None, t or 0, a or "", b or "") for c, t, a, b in turns if c == row.conv_id))
        assert [(m.role, m.text) for m in row.read.turns] == [(a, b) for *_, a, b in own]
        assert row.read.learned == "".join(b for *_, a, b in own if a == "assistant")


def test_templates():
    render = lambda source, **data: "".join(compile_template(source)(data).pieces)
    assert render("{% for m in a %}{% if loop.first %}<{% elif m == 'b' %}+{% else %}-{% endif %}{{ m }}{% endfor %}",
                  a=["a", "b", "c"]) == "<a+b-c"
    assert render("{{ a.b['c'] + ' x'|trim }}{{ a.gone }}{{ not (1 == 2) and 'y' }}", a={"b": {"c": "1"}}) == "1xy"
    out = compile_template("a{% generation %}{{ t }}{% endgeneration %}b")({"t": "né"})
    assert out.marks == [(1, 3)]
    assert fold(parse("{% if 1 == 1 %}a{{ 'b' + 'c' }}{% endif %}d")).parts[0].value == "abcd"
    assert render("{{ a.__class__ }}", a="text") == ""
    for bad in ("{{ open('x') }}", "{% for x in a %}", "{% import os %}", "{{ a b }}", "{{ 'x' + 1 }}", "{{ a|danger }}"):
        with pytest.raises(TemplateError):
            render(bad, a="1")
