"""Periodic runs of words, found with an enhanced suffix array.

A run is a passage that repeats itself at once, such as a phrase said over and
over. Wherever one ends, its last two periods are a square followed by a word
that breaks the pattern: the two suffixes at the halves of that square part
exactly one period deep. So in every interval of suffixes with a longest common
prefix of d words, the suffixes i of its smaller part are tested for a partner
i + d or i - d in the other part, by their places in the suffix array. Squares
found this way are rotated to the left as far as the period holds, which gives
the whole run. Intervals are bounds in the array; no tree is built.

Word hashes have 64 bits and equal ones are taken as equal words. Everything
beyond single words is compared exactly, in memory in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch.llm.words import Words, covered, find_words, mix, runs, sums
from linewatch.session import ship_package

# A run has at least so many words, and so many times its period.
MIN_WORDS = 6
MIN_REPEATS = 4
# Suffixes tested at once; more are taken in turns.
TESTED = 1 << 20

FIELDS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
UNKNOWN = np.iinfo(np.int64).max


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for sizes[0] numbers, then the same from first[1] on, ..."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _halved(values: np.ndarray) -> np.ndarray:
    """The smaller value of each pair of neighbours."""
    return np.minimum.reduceat(values, np.arange(0, len(values), 2))


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of values[first:last] for each range, none of them empty."""
    out = np.full(len(first), UNKNOWN)
    which = np.arange(len(first))
    while len(which):
        odd = first & 1 == 1
        out[which[odd]] = np.minimum(out[which[odd]], values[first[odd]])
        odd = last & 1 == 1
        out[which[odd]] = np.minimum(out[which[odd]], values[last[odd] - 1])
        first, last = first + 1 >> 1, last >> 1
        live = first < last
        which, first, last = which[live], first[live], last[live]
        values = _halved(values)
    return out


def last_within(values: np.ndarray, at: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each place the last one before it whose value is at most the limit; there is one."""
    levels, stopped = [values], []
    node, todo = at.copy(), np.arange(len(at))
    while len(todo):
        # Go up until the block to the left holds such a value, then down into it.
        here = node[todo]
        hit = (here & 1 == 1) & (levels[-1][here - 1] <= limit[todo])
        stopped.append(todo[hit])
        node[todo] = np.where(hit, here - 1, here >> 1)
        todo = todo[~hit]
        levels.append(_halved(levels[-1]))
    inside = np.zeros(0, np.int64)
    for level in range(len(stopped) - 1, 0, -1):
        inside = np.concatenate([inside, stopped[level]])
        right = np.minimum(2 * node[inside] + 1, len(levels[level - 1]) - 1)
        node[inside] = np.where(levels[level - 1][right] <= limit[inside], right, 2 * node[inside])
    return node


def suffix_array(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the place of each, and the words each has in common with
    the one before it. A suffix goes on to ``ends``; texts share no keys."""
    n = len(keys)
    order = np.argsort(keys)
    fresh = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    place = np.empty(n, np.int64)
    place[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    common = np.where(fresh, 0, UNKNOWN)
    size = 1
    while True:
        # Suffixes alike in their first ``size`` words are told apart by the next ``size``.
        alike = np.flatnonzero(np.bincount(place, minlength=n)[place] > 1)
        if len(alike) == 0:
            break
        after = alike + size
        then = np.where(after < ends[alike], place[np.minimum(after, n - 1)], -1)
        by = np.argsort(place[alike] * (n + 1) + then)
        alike, then = alike[by], then[by]
        group, at = place[alike], np.arange(len(alike))
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new = new_group | np.concatenate([[True], then[1:] != then[:-1]])
        opened = np.maximum.accumulate(np.where(new_group, at, 0))
        apart = np.flatnonzero(new & ~new_group)
        low, high = then[apart - 1], then[apart]
        shared = np.zeros(len(apart), np.int64)
        both = low >= 0
        shared[both] = least_between(common, low[both] + 1, high[both] + 1)
        common[group[apart] + apart - opened[apart]] = size + shared
        place[alike] = group + np.maximum.accumulate(np.where(new, at, 0)) - opened
        size *= 2
    order = np.empty(n, np.int64)
    order[place] = np.arange(n)
    return order, place, common


def _squares(words: Words, keys: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ends and periods of squares that the next word breaks, where the period
    fits ``repeats`` times."""
    n = len(words)
    order, place, common = suffix_array(keys, np.repeat(words.bounds[1:], words.counts))
    cut = np.flatnonzero((common > 0) & (common * repeats <= np.repeat(words.counts, words.counts)[order]))
    depth = common[cut]
    # An interval falls into the part before a cut and all that follows it.
    left = last_within(common, cut, depth)
    right = n - last_within(np.append(common, 0)[::-1], n - cut, depth - 1)
    wide = right - left >= repeats
    cut, depth, left, right = cut[wide], depth[wide], left[wide], right[wide]
    smaller = np.minimum(cut - left, right - cut)
    first = np.where(cut - left <= right - cut, left, cut)
    turns = np.cumsum(smaller) // TESTED
    for turn in np.unique(turns):
        own = np.flatnonzero(turns == turn)
        suffix = order[_ranges(first[own], smaller[own])]
        own = np.repeat(own, smaller[own])
        d, low, high = depth[own], left[own], right[own]
        here = first[own] == left[own]
        other_low, other_high = np.where(here, cut[own], low), np.where(here, high, cut[own])

        def holds(i: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            at = place[np.clip(i, 0, n - 1)]
            return (i >= 0) & (i < n) & (at >= low) & (at < high)

        for start, partner in ((suffix, suffix + d), (suffix - d, suffix - d)):
            found = np.flatnonzero(holds(partner, other_low, other_high))
            for back in range(1, repeats - 1):
                found = found[holds(start[found] - back * d[found], low[found], high[found])]
            yield start[found] + 2 * d[found], d[found]


def find_runs(words: Words, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of first word, length and smallest period of every run, in that order.

    Words are numbered over all texts; runs end where their text does.
    """
    if len(words) == 0:
        return np.zeros((0, 3), np.int64)
    keys = words.hashes ^ mix(words.text_of().astype(np.uint64) + np.uint64(1))
    parts = list(_squares(words, keys, repeats))
    ends, periods = (np.concatenate([p[k] for p in parts] or [np.zeros(0, np.int64)]) for k in (0, 1))
    by = np.lexsort((periods, ends))
    found, last, start = [], -1, 0
    for end, period in zip(ends[by].tolist(), periods[by].tolist()):
        if end == last and end - 2 * period >= start:
            continue  # a multiple of the period of the run that ends here
        last, start, step = end, end - 2 * period, 64
        while start > 0:
            low = max(start - step, 0)
            differ = np.flatnonzero(keys[low:start] != keys[low + period:start + period])
            if len(differ):
                start = low + int(differ[-1]) + 1
                break
            start, step = low, 2 * step
        if end - start >= max(min_words, repeats * period):
            found.append((start, end - start, period))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    sizes = np.where(kept, words.last - words.first + 1, 0)
    data = np.append(words.data, np.uint8(32))[_ranges(words.first, sizes)]
    data[np.cumsum(sizes[kept]) - 1] = 32
    total = sums(sizes, words.bounds)
    # The space after the last word of each text goes.
    inner = np.ones(len(data), bool)
    inner[np.cumsum(total)[total > 0] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(np.maximum(total - 1, 0))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(total),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[inner])])


def measure(texts: pa.Array, min_words: int, repeats: int) -> pa.StructArray:
    words = find_words(texts)
    start, length, period = find_runs(words, min_words, repeats).T
    own = np.searchsorted(words.bounds, start, "right") - 1
    rows = pa.StructArray.from_arrays([pa.array(start - words.bounds[own]), pa.array(length), pa.array(period)],
                                      ["start", "length", "period"])
    bounds = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=len(texts)))]).astype(np.int32)
    kept = ~covered(len(words), start + period, start + length)
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), pa.ListArray.from_arrays(pa.array(bounds), rows), _joined(words, kept)],
        ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text", result: str = "periodic",
                  min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with a struct column ``result`` (one of that name is replaced).

    ``n_words``: words of the text, split at ASCII white space. ``runs``: every
    maximal passage of at least ``min_words`` words that repeats ``repeats``
    (2 or more) times or more, with the number of its first word (from 0), its
    length and its smallest period, by start, then period; runs may overlap.
    ``collapsed``: the text with one period left of each run, its words joined
    by one space. Null and empty texts have no words, no runs and an empty
    ``collapsed``; repeated rows are worked on each by itself.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(FIELDS)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [measure(part, min_words, repeats) for part in runs(batch)]
            yield pa.concat_arrays(parts) if parts else measure(batch, min_words, repeats)

    found = measured(F.col(text).cast("binary"))
    return docs.withColumn(result, found).withColumn(
        result, F.col(result).withField("collapsed", F.col(result)["collapsed"].cast("string")))
