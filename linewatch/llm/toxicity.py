"""Toxic spans and document scores from a chain over words.

Labels mark documents; words become labelled tokens by evidence: those, and
word beginnings, that labelled toxic documents have far more often than
clean ones. A conditional random field learns to tag them from their own
evidence and their neighbours'. Its forward-backward marginals give the
offending offsets; the chance that any word is toxic, set against the labels,
scores a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch.llm.crf import Chain, calibrate
from linewatch.llm.labelled import sample
from linewatch.llm.words import (ALNUM, BYTE_BASE, Rolling, Words, find_words, mix, runs, sums)
from linewatch.session import ship_package

TRAINING_DOCS = 6_000
# A word or beginning is evidence from this many toxic documents on, at this log
# ratio to its share of clean ones, which counts as seen ``PRIOR_DOCS`` times more.
MIN_DOCS, MIN_EVIDENCE, PRIOR_DOCS = 4, 2.5, 1
# In bytes. Long ones tell variants of a long stem, which share no whole word.
BEGINNINGS = tuple(range(4, 11))
SEGMENT = 32
# Marginals below this say nothing; without it long texts would add them up.
LEAST = 0.02
FIELDS = "score double, spans array<struct<first:int,last:int,chance:double>>"


def _units(words: Words) -> list[np.ndarray]:
    """For each word, hashes of the word and of its beginnings of some lengths in bytes."""
    if len(words) == 0:
        return [words.hashes] * (1 + len(BEGINNINGS))
    bytes_ = Rolling(ALNUM.values[words.data], BYTE_BASE)
    return [words.hashes] + [
        mix(bytes_.of(words.first, np.minimum(words.first + k, words.last)) + np.uint64(k << 32))
        for k in BEGINNINGS]


@dataclass
class Tagger:
    hashes: np.ndarray
    evidence: np.ndarray
    filter: np.ndarray
    chain: Chain
    slope: float = 1.0
    level: float = 0.0

    @staticmethod
    def table(hashes: np.ndarray, evidence: np.ndarray) -> Tagger:
        known = np.zeros(1 << 20, bool)
        known[hashes & np.uint64(len(known) - 1)] = True
        return Tagger(hashes, evidence, known, Chain(np.zeros(4), np.zeros(3)))

    def features(self, words: Words) -> np.ndarray:
        """A constant, the word's evidence, and that of the words beside it."""
        own = np.zeros(len(words))
        for unit in _units(words):
            at = np.flatnonzero(self.filter[unit & np.uint64(len(self.filter) - 1)])
            if len(self.hashes) and len(at):
                place = np.minimum(np.searchsorted(self.hashes, unit[at]), len(self.hashes) - 1)
                found = self.hashes[place] == unit[at]
                own[at[found]] = np.maximum(own[at[found]], self.evidence[place[found]])
        text = words.text_of()
        beside = np.zeros((2, len(words)))
        same = text[1:] == text[:-1]
        beside[0, 1:] = own[:-1] * same
        beside[1, :-1] = own[1:] * same
        return np.stack([np.ones(len(words)), own, *beside], 1)

    @staticmethod
    def fit(texts: pa.Array, toxic: np.ndarray) -> Tagger:
        """Evidence from all texts, the chain from segments that cover toxic and clean ones."""
        parts, at, seen = [], 0, {0: [], 1: []}
        for part in runs(texts):
            words = find_words(part, ALNUM)
            owner = words.text_of()
            for unit in _units(words):
                # Each text counts a unit once.
                _, once = np.unique(unit ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
                marks = toxic[at + owner[once]]
                for mark in (0, 1):
                    found, docs = np.unique(unit[once][marks == mark], return_counts=True)
                    seen[mark].append(np.stack([found, docs.astype(np.uint64)]))
            parts.append((words, toxic[at:at + len(part)]))
            at += len(part)
        none = [np.zeros((2, 0), np.uint64)]
        both = {mark: _added(np.concatenate(seen[mark] or none, 1)) for mark in seen}
        hashes, docs = both[1][0][both[1][1] >= MIN_DOCS], both[1][1][both[1][1] >= MIN_DOCS]
        clean = np.zeros(len(hashes))
        if len(both[0][0]) and len(hashes):
            place = np.minimum(np.searchsorted(both[0][0], hashes), len(both[0][0]) - 1)
            clean = np.where(both[0][0][place] == hashes, both[0][1][place], 0)
        ratio = (np.log(docs / (toxic.sum() + 1))
                 - np.log((clean + PRIOR_DOCS) / (len(toxic) - toxic.sum() + 1)))
        strong = ratio >= MIN_EVIDENCE
        tagger = Tagger.table(hashes[strong], ratio[strong] / MIN_EVIDENCE)
        if not strong.any():
            tagger.chain.nodes[0] = tagger.level = -30
            return tagger
        features, states, lengths = [], [], []
        for words, marks in parts:
            x = tagger.features(words)
            tags = (x[:, 1] > 0) & (np.repeat(marks, words.counts) == 1)
            for a, b, mark in zip(words.bounds, words.bounds[1:], marks):
                for start in range(a, b, SEGMENT):
                    end = min(start + SEGMENT, b)
                    if start == a or tags[start:end].any():
                        features.append(x[start:end])
                        states.append(tags[start:end])
                        lengths.append(end - start)
        tagger.chain = Chain.fit(np.concatenate(features), np.concatenate([[0], np.cumsum(lengths)]),
                                 np.concatenate(states).astype(float))
        tagger.slope, tagger.level = calibrate(np.concatenate(
            [_doubts(tagger.chain.marginals(tagger.features(w), w.bounds), w) for w, _ in parts]), toxic)
        return tagger

    def score(self, texts: pa.Array) -> pa.Array:
        words = find_words(texts, ALNUM)
        chance = self.chain.marginals(self.features(words), words.bounds)
        score = 1 / (1 + np.exp(-(self.slope * _doubts(chance, words) + self.level)))
        bad = np.flatnonzero(chance >= 0.5)
        base = words.offsets[words.text_of()[bad]] if len(bad) else bad
        spans = pa.StructArray.from_arrays(
            [pa.array(words.first[bad] - base, pa.int32()), pa.array(words.last[bad] - base, pa.int32()),
             pa.array(chance[bad], pa.float64())], ["first", "last", "chance"])
        bounds = np.concatenate([[0], np.cumsum(sums(chance >= 0.5, words.bounds))])
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)],
            ["score", "spans"])


def _doubts(chance: np.ndarray, words: Words) -> np.ndarray:
    """For each text, minus the logarithm of the chance that none of its words is toxic, 30 at most."""
    doubt = -np.log1p(-np.minimum(np.where(chance >= LEAST, chance, 0), 1 - 1e-9))
    total = np.concatenate([[0], np.cumsum(doubt)])
    return np.minimum(total[words.bounds[1:]] - total[words.bounds[:-1]], 30)


def _added(counts: np.ndarray) -> np.ndarray:
    """Counts of equal hashes added up, by hash."""
    hashes, back = np.unique(counts[0], return_inverse=True)
    return np.stack([hashes, np.bincount(back, counts[1].astype(float),
                                         len(hashes)).astype(np.uint64)])


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                   doc_id: str = "doc_id", result: str = "toxicity",
                   training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` with a struct column ``result`` (one of that name is replaced):
    ``score`` from 0 to 1 and ``spans``, the byte ranges of offending words
    with their chance to be toxic.

    The tagger learns from at most ``training_docs`` rows of ``labels`` (0/1 in
    ``label``, joined by ``doc_id``). Null and empty texts get the lowest score, and so
    does everything if labelled toxic documents have no words of their own.
    """
    ship_package(docs.sparkSession)
    tagger = Tagger.fit(*sample(docs, labels, label, training_docs, doc_id, text))

    @F.arrow_udf(FIELDS)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([tagger.score(part) for part in runs(batch)] or [tagger.score(batch)])

    return docs.withColumn(result, score(F.col(text).cast("binary")))
