"""Token counts and token ids of a byte-level BPE vocabulary, in bulk.

A byte-level BPE splits a text into pre-tokens (words with their leading
space, numbers, punctuation, white space) and merges each by itself. Most
pre-tokens of a corpus are whole vocabulary entries. Which entries encode
alone as one token is proved once, by encoding every one of them; matching
pre-tokens are then counted directly, and only the rest is merged by the
tokenizer, each different one once while it stays in a bounded memo.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linewatch.llm.words import BYTE_BASE, Rolling, mix, runs, sums, text_bytes
from linewatch.session import ship_package

SPACES, LETTERS, NUMBERS, OTHERS = range(4)
# Characters from here on are left to the tokenizer, whose Unicode version may
# class them differently; so are texts that contain a special token's string.
KNOWN = 0x2028
_WHITE = {9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)}
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe, a pre-token of their own

MEMO_SLOTS = 1 << 20
MEMO_IDS = 8 << 20


def _class_of(char: int) -> int:
    if char in _WHITE:
        return SPACES
    kind = unicodedata.category(chr(char))[0]
    return LETTERS if kind == "L" else NUMBERS if kind == "N" else OTHERS


# Scripts that newer Unicode versions have extended are left to the tokenizer too.
_STABLE = [(0, 0x250), (0x2000, KNOWN)]


@lru_cache(1)
def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    classes, stable = np.full(KNOWN, OTHERS, np.uint8), np.zeros(KNOWN + 1, bool)
    for low, high in _STABLE:
        stable[low:high] = True
        classes[low:high] = [_class_of(c) for c in range(low, high)]
    return classes, stable, mix(np.arange(1, KNOWN + 1, dtype=np.uint64) * np.uint64(BYTE_BASE))


@dataclass
class PreTokens:
    """Pre-tokens of some texts: character ranges in ``text``, hashes, and
    bounds[i]:bounds[i + 1] for text i."""

    text: str
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def pre_tokens(text: str, chars: np.ndarray, offsets: np.ndarray) -> PreTokens:
    """Split texts that lie end to end in ``text``, at ``offsets``."""
    classes, _, values = _classes()
    n = len(chars)
    if n == 0:
        none = np.zeros(0, np.int64)
        return PreTokens(text, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    kind = classes[chars]
    opens = np.zeros(n + 1, bool)
    opens[offsets] = True
    start = np.ones(n + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    start |= opens
    # The last white space before a word stands apart; if a blank, it leads the word.
    word = np.flatnonzero(start[1:-1] & ~opens[1:-1] & (kind[:-1] == SPACES)) + 1
    start[word - 1] = True
    start[word[chars[word - 1] == 32]] = False
    quote = np.flatnonzero((chars == 39) & start[:-1])
    quote = quote[~opens[quote + 1]]
    for suffix in SUFFIXES:
        at = quote[quote + len(suffix) < n]
        fits = np.ones(len(at), bool)
        for step, letter in enumerate(suffix, 1):
            fits &= (chars[at + step] == ord(letter)) & ~opens[at + step]
        at = at[fits]
        start[at + 1] = False
        start[at + 1 + len(suffix)] = True
    first = np.flatnonzero(start[:-1])
    last = np.append(first[1:], n)
    hashes = mix(Rolling(values[chars], BYTE_BASE).of(first, last) + (last - first).astype(np.uint64))
    return PreTokens(text, first, last, hashes, np.searchsorted(first, offsets))


class Encoder:
    """Token ids of many texts, as the tokenizer in the file ``path`` gives
    them without added special tokens."""

    def __init__(self, path: str, whole: tuple[np.ndarray, np.ndarray]):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = whole
        self._clear()

    def _clear(self) -> None:
        """The memo as it starts: whole tokens only."""
        self.keys = np.zeros(MEMO_SLOTS, np.uint64)
        self.at = np.zeros(MEMO_SLOTS, np.int32)
        self.size = np.zeros(MEMO_SLOTS, np.int32)
        self.pool = np.zeros(MEMO_IDS, np.uint32)
        self.used = 0
        hashes, ids = self.whole
        self._store(hashes, np.ones(len(ids), np.int32), ids)

    def _store(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        slots = (hashes & np.uint64(MEMO_SLOTS - 1)).astype(np.int64)
        self.pool[self.used:self.used + len(ids)] = ids
        self.keys[slots] = hashes
        self.at[slots] = self.used + np.cumsum(sizes) - sizes
        self.size[slots] = sizes
        self.used += len(ids)

    def _merge(self, pre: PreTokens, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of pre-tokens that are not in the memo."""
        got = self.tokenizer.encode_batch_fast(
            [pre.text[a:b] for a, b in zip(pre.first[which].tolist(), pre.last[which].tolist())],
            add_special_tokens=False)
        ids = [e.ids for e in got]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        return sizes, np.fromiter((i for e in ids for i in e), np.uint32, int(sizes.sum()))

    def _look_up(self, pre: PreTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place and size of each pre-token's ids in an array of ids."""
        slots = (pre.hashes & np.uint64(MEMO_SLOTS - 1)).astype(np.int64)
        at, size = self.at[slots].astype(np.int64), self.size[slots]
        rest = np.flatnonzero(self.keys[slots] != pre.hashes)
        if len(rest) == 0:
            return at, size, self.pool
        hashes, which, back = np.unique(pre.hashes[rest], return_index=True, return_inverse=True)
        sizes, ids = self._merge(pre, rest[which])
        starts = np.cumsum(sizes) - sizes
        pool = np.concatenate([self.pool[:self.used], ids])
        at[rest], size[rest] = self.used + starts[back], sizes[back]
        if self.used + len(ids) > MEMO_IDS:
            self._clear()
        if self.used + len(ids) <= MEMO_IDS:
            self._store(hashes, sizes, ids)
        return at, size, pool

    def _split(self, texts: pa.Array) -> tuple[PreTokens, np.ndarray]:
        """Pre-tokens, and the texts that the tokenizer has to take whole
        (they have no pre-tokens here)."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        text = raw.decode("utf-8", "replace")
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        at = begins[offsets]
        odd = sums(~_classes()[1][np.minimum(chars, KNOWN)], at) > 0
        for special in self.special:
            if special in raw:
                odd |= np.array([special in (t or b"") for t in texts.to_pylist()])
        if odd.any():
            keep = np.repeat(~odd, np.diff(at))
            chars = chars[keep]
            text = chars.tobytes().decode("utf-32-le", "surrogatepass")
            at = np.concatenate([[0], np.cumsum(np.where(odd, 0, np.diff(at)))])
        return pre_tokens(text, chars, at), np.flatnonzero(odd)

    def _direct(self, texts: pa.Array, which: np.ndarray) -> list[list[int]]:
        return [self.tokenizer.encode(texts[int(i)].as_py().decode("utf-8", "replace"),
                                      add_special_tokens=False).ids for i in which]

    def counts(self, texts: pa.Array) -> np.ndarray:
        pre, odd = self._split(texts)
        _, size, _ = self._look_up(pre)
        counts = sums(size, pre.bounds)
        counts[odd] = [len(ids) for ids in self._direct(texts, odd)]
        return counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the bounds of each text's."""
        pre, odd = self._split(texts)
        at, size, pool = self._look_up(pre)
        before = np.cumsum(size, dtype=np.int64) - size
        ids = pool[np.repeat(at - before, size) + np.arange(int(size.sum()))]
        counts = sums(size, pre.bounds)
        if len(odd):
            direct = dict(zip(odd.tolist(), self._direct(texts, odd)))
            parts = np.split(ids, np.cumsum(counts)[:-1])
            parts = [np.array(direct.get(i, p), np.uint32) for i, p in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def default_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(4)
def whole_tokens(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ids of the vocabulary strings that encode alone as one token."""
    tokenizer = Tokenizer.from_file(path)
    special = tokenizer.get_added_tokens_decoder()
    ids = [i for i in range(tokenizer.get_vocab_size()) if i not in special]
    texts = tokenizer.decode_batch([[i] for i in ids])
    alone = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    stable = _classes()[1]
    proved = [(t, i) for t, i, e in zip(texts, ids, alone)
              if e.ids == [i] and all(stable[min(ord(c), KNOWN)] for c in t)]
    joined = "".join(t for t, _ in proved)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    last = np.cumsum([len(t) for t, _ in proved])
    first = np.concatenate([[0], last[:-1]])
    hashes = mix(Rolling(_classes()[2][chars], BYTE_BASE).of(first, last)
                 + (last - first).astype(np.uint64))
    return hashes, np.array([i for _, i in proved], np.uint32)


_encoders: dict[str, Encoder] = {}


def encoder(path: str, whole: tuple[np.ndarray, np.ndarray]) -> Encoder:
    """The encoder of a worker process, made once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path, whole)
    return _encoders[path]


def count_tokens(docs: DataFrame, text: str = "text", result: str = "n_tokens",
                 path: str | None = None) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in the column ``result``
    (one of that name is replaced), without added special tokens; null counts
    as empty.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library that
    every worker can read; by default ``byte_bpe_50k.json`` in the folder
    that the environment variable TOKENIZER_DIR names. Strings of special
    tokens inside a text are taken as the library does by default.
    """
    ship_package(docs.sparkSession)
    path = path or default_path()
    whole = whole_tokens(path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(path, whole)
        for batch in batches:
            parts = [own.counts(part) for part in runs(batch)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return docs.withColumn(result, count(F.col(text).cast("binary")))
