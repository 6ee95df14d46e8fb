"""Words of many texts as flat NumPy arrays, and hashes of their windows.

A batch of texts arrives as one Arrow binary array: all bytes end to end.
Words are found and hashed with array operations over those bytes, so no
Python object is made per word. Word and window hashes have 64 bits and
depend on the bytes alone: equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, which bounds the
# scratch memory of a task whatever the size of its Arrow batches.
RUN_BYTES = 1 << 20
# Odd multipliers of the rolling hashes over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240603)).integers(
    1, 2**64, 256, dtype=np.uint64)

SPACE = b" \t\n\v\f\r"


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value each byte is hashed as."""

    inside: np.ndarray
    values: np.ndarray


def _fold_case(values: np.ndarray) -> np.ndarray:
    folded = values.copy()
    folded[65:91] = values[97:123]
    return folded


_NOT_SPACE = ~_members(SPACE)
_ALNUM = _members(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))

# Words as they are written, split at ASCII white space.
EXACT = Alphabet(_NOT_SPACE, BYTE_VALUES)
# The same words with A-Z read as a-z.
CASELESS = Alphabet(_NOT_SPACE, _fold_case(BYTE_VALUES))
# Runs of letters and digits with A-Z read as a-z; every non-ASCII character is a letter.
ALNUM = Alphabet(_ALNUM, _fold_case(BYTE_VALUES))

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**i modulo 2**64 for i < n."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 2 * RUN_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Polynomial hashes of any ranges of an array of values."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.empty(len(values) + 1, np.uint64)
        self.sums[0] = 0
        np.cumsum(values * _power_table(base, len(values)), out=self.sums[1:])
        self.back = _power_table(pow(base, -1, 2**64), len(values) + 1)

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.sums[last] - self.sums[first]) * self.back[first]


@dataclass
class Words:
    """The words of some texts, one after another.

    ``hashes``, ``first`` and ``last`` have an entry per word (its hash and
    byte range in ``data``); text i has the words bounds[i]:bounds[i + 1]
    and the bytes offsets[i]:offsets[i + 1].
    """

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of ``size`` consecutive words of one text."""
        starts = np.flatnonzero(self.left() >= size)
        return starts, window_hashes(self.hashes, starts, size)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size) -> np.ndarray:
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    return mix(Rolling(hashes, WORD_BASE).of(starts, starts + size))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array and the offsets of its values; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(texts: pa.Array, most: int = RUN_BYTES) -> Iterator[pa.Array]:
    """The array in slices of about ``most`` bytes, with at least one text each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def find_words(texts: pa.Array, alphabet: Alphabet = EXACT) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet.inside[data]
    edge = inside[1:] != inside[:-1]
    # A word also ends where its text ends, though the next one may begin with a word.
    seams = np.unique(offsets)
    seams = seams[inside[seams] & inside[seams + 1]]
    first = np.flatnonzero(edge & inside[1:])
    last = np.flatnonzero(edge & inside[:-1])
    if len(seams):
        first = np.sort(np.concatenate([first, seams]))
        last = np.sort(np.concatenate([last, seams]))
    hashes = mix(Rolling(alphabet.values[data], BYTE_BASE).of(first, last)
                 + (last - first).astype(np.uint64)) if len(first) else np.zeros(0, np.uint64)
    return Words(data, offsets, hashes, first, last, np.searchsorted(first, offsets))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for every i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def covered(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the ranges first:last."""
    depth = np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1)
    return np.cumsum(depth)[:n] > 0
