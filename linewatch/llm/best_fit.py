"""Best-fit packing planned from a histogram of lengths.

How documents fill windows depends on their lengths alone. So the plan is made
from counts: lengths from the longest on, each into the windows with the least
room that still takes it, whole groups of equal windows at a time. The histogram
has no more entries than a window has tokens, whatever the size of the corpus.
Then every piece takes its planned slot by its rank among pieces of its length.
Ranks are numbered within tasks and shifted by what earlier tasks hold, so a
very common length is no burden to a single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from linewatch.functions.sizing import small_side
from linewatch.llm.components import cut_lineage
from linewatch.llm.tokens import Encoder, PreTokens, default_path
from linewatch.llm.words import (BYTE_BASE, BYTE_VALUES, CASELESS, SPACE, Rolling, mix, runs,
                                  text_bytes)
from linewatch.session import ship_package

CAPACITY = 2048
END_ID = 0
SLOTS = "length long, first_rank long, items long, a_window long, first_window long, first_offset long"


SPACES, LETTERS, DIGITS, OTHERS = range(4)


def _kinds() -> np.ndarray:
    """Kinds of bytes. Every byte from 0xC3 up to the end of Latin-1 letters is a letter here."""
    kinds = np.full(256, OTHERS, np.uint8)
    for kind, chars in ((SPACES, SPACE), (DIGITS, b"0123456789"), (LETTERS, bytes([
            *range(65, 91), *range(97, 123), 0xC3, *range(0x80, 0xC0)]))):
        kinds[np.frombuffer(chars, np.uint8)] = kind
    return kinds


def _byte_chars() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: its own
    if that can be printed, else one from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in own)}


BYTE_CHARS = _byte_chars()


def _as_chars(part: bytes) -> str:
    return part.decode().lower().encode().decode("latin-1").translate(BYTE_CHARS)


class PartEncoder(Encoder):
    """Token ids of a tokenizer that reads A-Z as a-z, drops white space, and
    encodes runs of letters, single digits and runs of other characters apart.

    Each different part is encoded once while it stays in the memo. Words with
    characters beyond Latin-1 letters, an apostrophe (which may begin a part of
    its own) or the first character of a special token are one part each.
    """

    KINDS = _kinds()

    def __init__(self, path: str):
        super().__init__(path, (np.zeros(0, np.uint64), np.zeros(0, np.uint32)))
        self.whole_word = np.zeros(256, bool)
        self.whole_word[0xC4:] = self.whole_word[0xC2] = True
        self.opens_special = np.isin(np.arange(256), [s[0] for s in self.special])
        self.whole_word[ord("'")] = True
        self.whole_word |= self.opens_special
        apart = re.escape(bytes(np.flatnonzero(self.whole_word[:128]).tolist()))
        self.plain = re.compile(
            rb"(?:[^%b\x80-\xFF]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])*" % apart).fullmatch

    def _split(self, texts: pa.Array) -> tuple[PreTokens, np.ndarray]:
        data, offsets = text_bytes(texts)
        n, kind = len(data), self.KINDS[data]
        edge = np.ones(n + 1, bool)
        edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGITS)
        edge[offsets] = True
        odd = self.whole_word[data]
        # The signs for times and divided by lie among the Latin-1 letters.
        odd[:-1] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
        odd = np.flatnonzero(odd)
        exact = np.zeros(0, np.int64)
        if len(odd):
            # Edges within the words around these bytes go.
            stops = np.unique(np.concatenate([offsets, np.flatnonzero(kind == SPACES)]))
            at = np.searchsorted(stops, odd, "right")
            low, high = stops[at - 1], stops[at]
            low = low + (kind[low] == SPACES)
            inner = np.zeros(n + 2, np.int64)
            first = np.concatenate([[True], low[1:] != low[:-1]])
            inner[low[first] + 1] += 1
            inner[high[first]] -= 1
            edge &= np.cumsum(inner)[:n + 1] == 0
            exact = np.unique(low[self.opens_special[data[odd]]])
        bounds = np.flatnonzero(edge)
        first, last = bounds[:-1], bounds[1:]
        words = kind[first] != SPACES if n else np.zeros(0, bool)
        first, last = first[words], last[words]
        sizes = (last - first).astype(np.uint64)
        hashes = mix(Rolling(CASELESS.values[data], BYTE_BASE).of(first, last) + sizes) if n else sizes
        if len(exact):
            # Special tokens are told apart by case.
            which = np.searchsorted(first, exact)
            hashes[which] = mix(Rolling(BYTE_VALUES[data], BYTE_BASE).of(first[which], last[which]) + np.uint64(1 << 40))
        return PreTokens(data.tobytes(), first, last, hashes, np.searchsorted(first, offsets)), np.zeros(0, np.int64)

    def _merge(self, pre: PreTokens, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [pre.text[a:b] for a, b in zip(pre.first[which].tolist(), pre.last[which].tolist())]
        # What is one part to the tokenizer as well goes to its merges at once.
        merge = self.tokenizer.model.tokenize
        ids = [[t.id for t in merge(part.lower().decode() if part.isalnum() else _as_chars(part))]
               if part.isalnum() or self.plain(part) else None for part in parts]
        others = [i for i, own in enumerate(ids) if own is None]
        for i, got in zip(others, self.tokenizer.encode_batch_fast(
                [parts[i].decode("utf-8", "replace") for i in others], add_special_tokens=False)):
            ids[i] = got.ids
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))


_encoders: dict[str, PartEncoder] = {}


def plan(counts: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Slots for counts[k] pieces of each length k, as rows of ``SLOTS``.

    A row places the pieces of one length from ``first_rank`` on: ``a_window``
    of them side by side from ``first_offset`` in each window from ``first_window``.
    """
    room_left: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    slots, opened = [], 0
    for length in range(capacity, 0, -1):
        left, rank, room = int(counts[length]), 0, length
        while left:
            while room < capacity and not room_left[room]:
                room += 1
            each = room // length
            if room_left[room]:
                window, windows = room_left[room].pop()
            else:
                window, windows = opened, -(-left // each)
                opened += windows
            # A window stays the best fit until it takes no more of this length.
            full = min(windows, left // each)
            some = left - full * each if full < windows else 0
            used = full + (some > 0)
            for first, many, items in ((window, full, each), (window + full, used - full, some)):
                if many:
                    slots.append((length, rank, many * items, items, first, capacity - room))
                    room_left[room - items * length].append((first, many))
                    rank += many * items
            if used < windows:
                room_left[room].append((window + used, windows - used))
            left -= full * each + some
    return slots


def _rank_in(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many pieces of its length came before each piece; ``seen`` is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    at = np.arange(len(lengths))
    opens = np.concatenate([[True], lengths[order][1:] != lengths[order][:-1]])
    rank = np.empty(len(lengths), np.int64)
    rank[order] = at - np.maximum.accumulate(np.where(opens, at, 0))
    rank += seen[lengths]
    seen += np.bincount(lengths, minlength=len(seen))
    return rank


def cut_pieces(docs: DataFrame, keep: str, text: str, capacity: int, path: str) -> DataFrame:
    """Documents as token ids in pieces of at most ``capacity``, each with its
    task (``part``) and its rank there among pieces of its length (``nth``)."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(keep).alias("key"), F.col(text).cast("binary").alias("text"))
    schema = StructType([
        rows.schema["key"], StructField("piece", IntegerType()),
        *[StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "part", "nth")],
        StructField("ids", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _encoders:
            _encoders[path] = PartEncoder(path)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            at = 0
            for texts in runs(batch.column(1)):
                ids, bounds = _encoders[path].ids(texts)
                ids = np.insert(ids, bounds[1:], np.uint32(END_ID)).astype("<u4")
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[doc] - piece * capacity, capacity)
                cuts = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                blobs = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                numbers = (piece * capacity, length, sizes[doc], np.full(len(doc), part), _rank_in(length, seen))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)).take(pa.array(doc)), pa.array(piece, pa.int32()),
                     *[pa.array(c, pa.int64()) for c in numbers], blobs], schema.names)
                at += len(texts)

    return rows.mapInArrow(cut, schema)


def pack_best_fit(docs: DataFrame, keep: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                  path: str | None = None) -> DataFrame:
    """Pieces of all documents in as few windows of ``capacity`` tokens as best fit needs.

    A document is the token ids of its text (null: none) and the id 0 that ends
    it. Only longer ones are cut, into pieces of ``capacity`` tokens and a rest.
    A row per piece: the column ``keep`` of its document, its number ``piece``,
    the document's tokens before it (``start``), its ``length``, the document's
    ``doc_tokens``, its window (``sequence_id``) and place there (``offset``,
    without gaps from 0), and its ``ids`` as little-endian unsigned 32-bit
    numbers. Repeated rows are documents of their own.

    ``path`` is a file of the ``tokenizers`` library that every worker can read,
    of a tokenizer as ``PartEncoder`` describes; by default ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(cut_pieces(docs, keep, text, capacity, path or default_path("word_bpe_49k.json")))
    held = cut_lineage(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("items")))
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("items").alias("items")).collect():
        counts[row.length] = row["items"]
    slots = spark.createDataFrame(plan(counts, capacity), SLOTS).withColumnRenamed("length", "slot_length")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = held.select("length", "part", F.coalesce(F.sum("items").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("nth") + F.col("before") - F.col("first_rank")
    placed = pieces.join(small_side(shifts), ["length", "part"]).join(
        F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (rank >= 0) & (rank < F.col("items")))
    return placed.select(
        F.col("key").alias(keep), "piece", "start", "length", "doc_tokens",
        (F.col("first_window") + F.floor(rank / F.col("a_window"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + rank % F.col("a_window") * F.col("length")).alias("offset"), "ids")
