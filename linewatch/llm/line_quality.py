"""Document quality from a chain over lines.

A conditional random field labels every line good or bad from the line
itself and the lines beside it. The forward-backward marginals of a document,
weighted by the length of its lines, are its quality.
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
from linewatch.llm.words import find_words, runs
from linewatch.session import ship_package

TRAINING_DOCS = 12_000


def _is(test) -> np.ndarray:
    return np.array([test(chr(i)) if i < 128 else False for i in range(256)], float)


# Shares of a line's bytes that are of these kinds.
KINDS = [_is(str.isupper), _is(str.isdigit), _is(lambda c: c in "#*$%&|<>"),
         _is(lambda c: c in "!?"), _is(lambda c: c in ".,;:'\"()-")]


def lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, the bounds of each text's lines, and the line lengths."""
    words = find_words(texts)
    n = len(words)
    if n == 0:
        return np.zeros((0, 3 * (len(KINDS) + 5) + 1)), words.bounds, np.zeros(0)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    line, text = breaks[words.first], words.text_of()
    opens = np.concatenate([[True], (line[1:] != line[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], n)
    count = (last - first).astype(float)
    start, end = words.first[first], words.last[last - 1]
    length = (end - start).astype(float)

    def added(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[b] - total[a]

    again = np.zeros(n)
    for step in (1, 2, 3):  # a word repeated soon after
        again[step:] = np.maximum(again[step:], (words.hashes[step:] == words.hashes[:-step])
                                  & (text[step:] == text[:-step]))
    size = (words.last - words.first).astype(float)
    own = np.stack([
        *[added(kind[words.data], start, end) / length for kind in KINDS],
        added(again, first, last) / count, added(size, first, last) / count / 10,
        np.log(count) / 5, added(size <= 1, first, last) / count, added(size > 20, first, last) / count], 1)
    bounds = np.searchsorted(first, words.bounds)
    owner = text[first]
    beside = np.zeros((len(own), 2, own.shape[1]))
    same = (owner[1:] == owner[:-1])[:, None]
    beside[1:, 0] = own[:-1] * same
    beside[:-1, 1] = own[1:] * same
    return (np.concatenate([np.ones((len(own), 1)), own, beside.reshape(len(own), -1)], 1), bounds, length)


@dataclass
class Judge:
    chain: Chain
    slope: float
    level: float

    def share(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean chance of a good line; texts without words: 0."""
        features, bounds, length = lines(texts)
        chance = self.chain.marginals(features, bounds)
        good = np.concatenate([[0], np.cumsum(chance * length)])
        all_ = np.concatenate([[0], np.cumsum(length)])
        return ((good[bounds[1:]] - good[bounds[:-1]])
                / np.maximum(all_[bounds[1:]] - all_[bounds[:-1]], 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.share(texts) + self.level)))

    @staticmethod
    def fit(texts: pa.Array, good: np.ndarray) -> Judge:
        if len(set(good.tolist())) < 2:
            only = 30.0 if len(good) == 0 or good[0] else -30.0
            return Judge(Chain(np.zeros(3 * (len(KINDS) + 5) + 1), np.zeros(3)), 0.0, only)
        read = [lines(part) for part in runs(texts)]
        features = np.concatenate([x for x, _, _ in read])
        counts = np.concatenate([np.diff(b) for _, b, _ in read])
        states = np.repeat(good, counts)
        # Each document counts once, each class half.
        share = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
        judge = Judge(Chain.fit(features, np.concatenate([[0], np.cumsum(counts)]), states,
                                np.repeat(share / np.maximum(counts, 1), counts)), 1.0, 0.0)
        x = np.concatenate([judge.share(part) for part in runs(texts)])
        return Judge(judge.chain, *calibrate(x, good))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                  doc_id: str = "doc_id", result: str = "score",
                  training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` with a quality from 0 to 1 in the column ``result`` (one of that
    name is replaced).

    The judge learns from at most ``training_docs`` rows of ``labels`` (0/1 in
    ``label``, joined by ``doc_id``): every line of a document has its label.
    Null texts and texts without words get the score of a document without a
    good line. If all labels are equal, so are the scores.
    """
    ship_package(docs.sparkSession)
    judge = Judge.fit(*sample(docs, labels, label, training_docs, doc_id, text))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [judge.score(part) for part in runs(batch)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(result, score(F.col(text).cast("binary")))
