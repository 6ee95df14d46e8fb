"""Benchmark decontamination with winnowed fingerprints.

Of the k-word hashes in every window of consecutive ones the smallest is kept
as a fingerprint. Both sides choose by the same rule, so any shared passage
of k + window - 1 words has a fingerprint in common. Where a fingerprint of a
document meets one of a benchmark item, the hit is extended: every passage of
full length around it is compared with the item's passages.

The benchmark is a stated query set: it is read in blocks of bounded size,
each of which goes to every task, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewatch.llm.words import ALNUM, Words, covered, find_words, runs, sums, window_hashes
from linewatch.session import ship_package

# Words of a passage that counts as leaked.
SPAN = 10
BLOCK_BYTES = 16 << 20

HITS = "n_words long, n_hit long, items array<string>, spans array<struct<first:int,last:int>>"
_SPAN_TYPE = pa.struct([("first", pa.int32()), ("last", pa.int32())])


def fingerprints(words: Words, span: int) -> np.ndarray:
    """Word positions whose k-gram is the smallest of a window; k-grams and
    windows share the span so that each passage of ``span`` words has one."""
    k = (span + 1) // 2
    window = span - k + 1
    starts, grams = words.windows(k)
    if len(starts) == 0:
        return starts
    full = words.left()[starts] >= span
    at = np.flatnonzero(full)
    best = at.copy()
    for step in range(1, window):
        best = np.where(grams[at + step] < grams[best], at + step, best)
    return starts[np.unique(best)]


@dataclass
class Passages:
    """Fingerprints and full passages of the items that have ``span`` words or more."""

    span: int
    grams: np.ndarray     # sorted k-gram hashes of the fingerprints
    windows: np.ndarray   # sorted hashes of all passages
    items: np.ndarray     # the item of each passage

    @staticmethod
    def of(words: Words, chosen: np.ndarray, span: int) -> Passages:
        """From the texts that ``chosen`` marks."""
        k = (span + 1) // 2
        text_of = words.text_of()
        prints = fingerprints(words, span)
        prints = prints[chosen[text_of[prints]]]
        starts, hashes = words.windows(span)
        keep = chosen[text_of[starts]]
        starts, hashes = starts[keep], hashes[keep]
        order = np.argsort(hashes, kind="stable")
        return Passages(span, np.unique(window_hashes(words.hashes, prints, k)),
                        hashes[order], text_of[starts][order])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start of each passage that an item has too, and the item; a passage
        of several items comes once for each."""
        k = (self.span + 1) // 2
        prints = fingerprints(words, self.span)
        prints = prints[_among(window_hashes(words.hashes, prints, k), self.grams)]
        # A passage that holds the k-gram at p starts at most span - k words before it.
        reach = prints[:, None] - np.arange(self.span - k + 1)
        starts = np.unique(reach[reach >= 0])
        starts = starts[words.left()[starts] >= self.span]
        hashes = window_hashes(words.hashes, starts, self.span)
        low = np.searchsorted(self.windows, hashes, "left")
        many = np.searchsorted(self.windows, hashes, "right") - low
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(starts, many), self.items[np.repeat(low, many) + within]


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if len(table) == 0:
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values


@dataclass
class Block:
    """A bounded part of the benchmark, ready to be looked up."""

    ids: list[str]
    passages: list[Passages]

    @staticmethod
    def of(ids: list[str], texts: pa.Array, span: int) -> Block:
        words = find_words(texts, ALNUM)
        # An item shorter than the span is one passage of its own length.
        size = np.minimum(words.counts, span)
        return Block(ids, [Passages.of(words, size == s, int(s)) for s in np.unique(size) if s])

    def mark(self, texts: pa.Array, before: pa.Array | None) -> pa.Array:
        """Hits of these items in the texts, with those of earlier blocks."""
        words = find_words(texts, ALNUM)
        found = [p.find(words) for p in self.passages]
        starts = np.concatenate([s for s, _ in found] + [np.zeros(0, np.int64)])
        items = np.concatenate([i for _, i in found] + [np.zeros(0, np.int64)])
        ends = starts + np.concatenate([np.full(len(s), p.span) for p, (s, _) in
                                        zip(self.passages, found)] + [np.zeros(0, np.int64)])
        text_of = words.text_of()
        names: list[set[str]] = [set() for _ in range(len(texts))]
        for text, item in np.unique(np.stack([text_of[starts], items], 1), axis=0).tolist():
            names[text].add(self.ids[item])
        if before is not None:
            for text, old in enumerate(before.to_pylist()):
                names[text].update(old["items"])
                spans = np.array([[s["first"], s["last"]] for s in old["spans"]], np.int64)
                if len(spans):
                    starts = np.concatenate([starts, spans[:, 0] + words.bounds[text]])
                    ends = np.concatenate([ends, spans[:, 1] + words.bounds[text]])
        hit = covered(len(words), starts, ends)
        # Maximal runs of hit words; a run ends with its text.
        first = np.flatnonzero(hit & np.concatenate(
            [[True], ~hit[:-1] | (text_of[1:] != text_of[:-1])])[:len(hit)])
        last = np.flatnonzero(hit & np.concatenate(
            [~hit[1:] | (text_of[1:] != text_of[:-1]), [True]])[-len(hit) or None:][:len(hit)]) + 1
        base = words.bounds[text_of[first]] if len(first) else first
        spans = pa.StructArray.from_arrays(
            [pa.array(first - base, pa.int32()), pa.array(last - base, pa.int32())],
            fields=list(_SPAN_TYPE))
        return pa.StructArray.from_arrays(
            [pa.array(words.counts, pa.int64()), pa.array(sums(hit, words.bounds), pa.int64()),
             pa.array([sorted(s) for s in names], pa.list_(pa.string())),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.bounds), pa.int32()),
                                      spans)],
            ["n_words", "n_hit", "items", "spans"])


def _marked(block: Block, text: Column, before: Column | None) -> Column:
    if before is None:
        @F.arrow_udf(HITS)
        def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.concat_arrays([block.mark(part, None) for part in runs(batch)]
                                       or [block.mark(batch, None)])
        return mark.asNondeterministic()(text)

    @F.arrow_udf(HITS)
    def mark_more(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, old in batches:
            parts, at = [], 0
            for part in runs(batch):
                parts.append(block.mark(part, old.slice(at, len(part))))
                at += len(part)
            yield pa.concat_arrays(parts or [block.mark(batch, old)])
    return mark_more.asNondeterministic()(text, before)


def blocks(items: DataFrame, item_id: str, text: str, span: int,
           block_bytes: int) -> Iterator[Block]:
    """The benchmark in blocks of about ``block_bytes`` of text, one in memory at a time."""
    rows = items.select(F.col(item_id).cast("string").alias("id"),
                        F.col(text).cast("binary").alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    for i in range(n):
        part = rows if n == 1 else rows.where(
            F.pmod(F.xxhash64("text", "id"), F.lit(n)) == i)
        got = part.toArrow()
        yield Block.of([x or "" for x in got["id"].to_pylist()],
                       got["text"].combine_chunks() if got.num_rows else pa.array([], pa.binary()),
                       span)


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", result: str = "leaks",
               item_id: str = "item_id", item_text: str = "text", span: int = SPAN,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``result`` (one of that name is replaced):
    ``n_words``, ``n_hit`` (words inside a passage of an item), ``items`` (ids
    of the items found, as text) and ``spans`` (the hit words as ranges).

    A passage is ``span`` consecutive words of an item, or all of a shorter
    item. Words are runs of letters and digits with A-Z read as a-z. Null and
    empty texts have no words, and such items are never found; an item
    without an id is reported as an empty string. Repeated items count once
    for each different id.
    """
    ship_package(docs.sparkSession)
    hits = None
    for block in blocks(items, item_id, item_text, span, block_bytes):
        hits = _marked(block, F.col(text).cast("binary"), hits)
    return docs.withColumn(result, hits)
