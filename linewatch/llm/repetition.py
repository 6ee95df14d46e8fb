"""Quality rules from repeated passages, found with a suffix array.

A suffix array over the words of a text puts equal continuations next to
each other. The longest common prefix of neighbours bounds the intervals of
maximal repeated substrings; the union of their spans gives the share of the
text that says something twice, and the largest prefix its longest repeat.
Texts whose share or longest repeat is beyond a limit are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewatch.llm.words import SPACE, Words, covered, find_words, mix, runs, sums
from linewatch.session import ship_package

SYMBOLS = b"#*$%&|<>"
# A repeat counts from this many words on.
MIN_REPEAT = 8
MAX_REPEATED_SHARE = 0.4
MAX_LONGEST_REPEAT = 200

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, repeated_words long, longest_repeat long")


def longest_matches(words: Words) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and
    also starts at another word of the same text."""
    n = len(words)
    best = np.zeros(n, np.int64)
    if n == 0:
        return best
    ends = np.repeat(words.bounds[1:], words.counts)
    key = words.hashes ^ mix(words.text_of().astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    starts_group = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts_group, np.arange(n), 0))
    levels, size = [rank], 1
    while True:
        # Prefix doubling, only for suffixes that still share their rank.
        group = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(group[rank] > 1)
        if len(open_) == 0:
            break
        after = open_ + size
        inner = after < ends[open_]
        second = np.where(inner, rank[np.minimum(after, n - 1)] + 1, 0)
        pair = rank[open_] * (n + 1) + second
        order = np.argsort(pair)
        sorted_pair, sorted_rank = pair[order], rank[open_][order]
        at = np.arange(len(order))
        new_pair = np.concatenate([[True], sorted_pair[1:] != sorted_pair[:-1]])
        new_rank = np.concatenate([[True], sorted_rank[1:] != sorted_rank[:-1]])
        offset = (np.maximum.accumulate(np.where(new_pair, at, 0))
                  - np.maximum.accumulate(np.where(new_rank, at, 0)))
        rank = rank.copy()
        rank[open_[order]] = sorted_rank + offset
        levels.append(rank)
        size *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    one, two = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 2, -1, -1):
        a, b = one + common, two + common
        ok = (a < ends[one]) & (b < ends[two])
        ok[ok] = levels[level][a[ok]] == levels[level][b[ok]]
        common[ok] += 1 << level
    np.maximum.at(best, one, common)
    np.maximum.at(best, two, common)
    return best


def _duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
# First bytes of characters that are not white space: UTF-8 continues characters with 0x80-0xBF.
_STARTS_WORD_CHAR = ~np.isin(np.arange(256), np.frombuffer(SPACE, np.uint8))
_STARTS_WORD_CHAR[0x80:0xC0] = False


def measure(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    """The figures of ``repetition`` for an array of texts."""
    words = find_words(texts)
    match = longest_matches(words)
    three = np.flatnonzero(match >= 3)
    long_ = np.flatnonzero(match >= min_repeat)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.text_of()[long_], match[long_])
    n = len(words)
    columns = [
        words.counts,
        sums(_STARTS_WORD_CHAR[words.data], words.offsets),
        sums(_IS_SYMBOL[words.data], words.offsets),
        np.array([_duplicate_lines(t) for t in texts.to_pylist()], np.int64),
        sums(covered(n, three, three + 3), words.bounds),
        sums(covered(n, long_, long_ + match[long_]), words.bounds),
        longest,
    ]
    names = [field.split()[0] for field in FIELDS.split(", ")]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def repetition(text: Column | str, min_repeat: int = MIN_REPEAT) -> Column:
    """A struct of figures about one text; null counts as an empty text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``repeated_words`` (words in repeats of ``min_repeat`` words or more) and
    ``longest_repeat`` (words of the longest such repeat, else 0).
    """

    @F.arrow_udf(FIELDS)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [measure(part, min_repeat) for part in runs(batch)]
            yield pa.concat_arrays(parts) if parts else measure(batch, min_repeat)

    return measured.asNondeterministic()(F.col(text).cast("binary") if isinstance(text, str)
                                         else text.cast("binary"))


def quality_rules(docs: DataFrame, text: str = "text", result: str = "quality",
                  max_share: float = MAX_REPEATED_SHARE, max_longest: int = MAX_LONGEST_REPEAT,
                  min_words: int = 50) -> DataFrame:
    """``docs`` with a struct column ``result``: the figures of ``repetition``,
    ``base_failed`` and ``kept``. A column already called ``result`` is replaced.

    A text fails the base rules with under ``min_words`` words or over half of
    them in repeated three-word windows. Of the others, those are kept that
    repeat at most ``max_share`` of their words and no passage of over
    ``max_longest`` words. Empty and null texts fail.
    """
    ship_package(docs.sparkSession)
    q = F.col(result)
    failed = (q.n_words < min_words) | (100 * q.n_repeat_words > 50 * q.n_words)
    fine = (q.repeated_words <= max_share * q.n_words) & (q.longest_repeat <= max_longest)
    return (docs.withColumn(result, repetition(text))
            .withColumn(result, q.withField("base_failed", failed)
                        .withField("kept", ~failed & fine)))
