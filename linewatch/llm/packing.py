"""Packing token sequences into training windows by multiway differencing.

Karmarkar-Karp differencing keeps partial partitions of the pieces into
windows. It merges the two with the widest spread of window sizes, the
largest windows of one onto the smallest of the other, until a single
partition of near-equal windows is left. If one of them exceeds the capacity,
the number of windows rises and the pieces are dealt anew.

Documents are packed where they are read: a task deals blocks of about
``BLOCK_WINDOWS`` windows, so nothing is shuffled and its memory is bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from linewatch.llm.tokens import default_path, encoder, whole_tokens
from linewatch.llm.words import runs
from linewatch.session import ship_package

CAPACITY = 1024
END_ID = 0
BLOCK_WINDOWS = 192
# What is left of a document after its full windows is cut into pieces of at
# most this share of a window: more pieces a window leave less padding.
PIECES_A_WINDOW = 4
OUTPUT = ["start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def difference(sizes: np.ndarray, n: int) -> list[list[int]]:
    """Deal items of these sizes (n or more of them) into n near-equal sets by differencing."""
    # A partition: window sizes in falling order, with the first and last item
    # of each window's chain (-1: none); ``after`` links the items of a chain.
    after = np.full(len(sizes), -1)
    order = np.argsort(-sizes, kind="stable")
    heap = []
    # The first partitions hold n items each: what merging single items of
    # falling size would give, since each lands in an empty window.
    for k, at in enumerate(range(0, len(order), n)):
        items = order[at:at + n]
        load, chain = np.zeros(n, np.int64), np.full(n, -1)
        load[:len(items)], chain[:len(items)] = sizes[items], items
        heap.append((int(load[-1] - load[0]), k, load, chain, chain.copy()))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, load, head, tail = heapq.heappop(heap)
        _, _, load2, head2, tail2 = heapq.heappop(heap)
        load2, head2, tail2 = load2[::-1], head2[::-1], tail2[::-1]
        both = (tail >= 0) & (head2 >= 0)
        after[tail[both]] = head2[both]
        load = load + load2
        head = np.where(head >= 0, head, head2)
        tail = np.where(tail2 >= 0, tail2, tail)
        fall = np.argsort(-load, kind="stable")
        load, head, tail = load[fall], head[fall], tail[fall]
        heapq.heappush(heap, (int(load[-1] - load[0]), made, load, head, tail))
        made += 1
    sets = []
    for item in heap[0][3].tolist() if heap else []:
        own = []
        while item >= 0:
            own.append(item)
            item = int(after[item])
        if own:
            sets.append(own)
    return sets


def deal(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Sets of items that fit ``capacity``, near-equal and few."""
    n = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        sets = difference(sizes, n)
        most = max((int(sizes[s].sum()) for s in sets), default=0)
        if most <= capacity:
            return sets
        n += max(1, (most - capacity) * n // (4 * capacity))


def cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of the pieces: full windows first, then the
    rest in equal parts of at most a share of a window."""
    most = capacity // PIECES_A_WINDOW
    full, rest = lengths // capacity, lengths % capacity
    parts = -(-rest // most)
    doc = np.repeat(np.arange(len(lengths)), full + parts)
    k = np.arange(len(doc)) - np.repeat(np.cumsum(full + parts) - full - parts, full + parts)
    over = k - full[doc]
    split = lambda i: rest[doc] * i // np.maximum(parts[doc], 1)
    start = np.where(over < 0, k * capacity, full[doc] * capacity + split(np.maximum(over, 0)))
    length = np.where(over < 0, capacity, split(over + 1) - split(np.maximum(over, 0)))
    return doc, start, length


def pack_block(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of document, start, length, window and offset in it, for documents
    of these lengths; windows are numbered from 0."""
    doc, start, length = cut(lengths, capacity)
    whole = np.flatnonzero(length == capacity)
    part = np.flatnonzero(length < capacity)
    sets = deal(length[part], capacity) if len(part) else []
    rows = np.concatenate([whole, *[part[s] for s in sets]]) if len(doc) else whole
    window = np.concatenate([np.arange(len(whole)),
                             len(whole) + np.repeat(np.arange(len(sets)), [len(s) for s in sets])])
    window = window.astype(np.int64)
    before = np.cumsum(length[rows]) - length[rows]
    opens = np.concatenate([[True], window[1:] != window[:-1]])[:len(rows)]
    offset = before - np.maximum.accumulate(np.where(opens, before, 0))
    return np.stack([doc[rows], start[rows], length[rows], window, offset], 1)


def pack(docs: DataFrame, keep: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
         path: str | None = None) -> DataFrame:
    """Pieces of all documents, laid out in windows of at most ``capacity`` tokens.

    A document is the token ids of its text (null: none) and the id 0 that
    ends it. Each row is a piece: the column ``keep`` of its document, the
    document's tokens before it (``start``), its ``length``, the tokens of the
    whole document (``doc_tokens``), the window (``sequence_id``) and its place
    there (``offset``, without gaps from 0), and its ``ids`` as little-endian
    unsigned 32-bit numbers. Every token is in exactly one piece. Repeated
    rows are documents of their own. ``path``: see ``tokens.count_tokens``.
    """
    ship_package(docs.sparkSession)
    path = path or default_path()
    whole = whole_tokens(path)
    rows = docs.select(F.col(keep), F.col(text).cast("binary").alias("text" if keep != "text"
                                                                     else "text_"))
    schema = StructType([rows.schema[0], *[StructField(c, LongType()) for c in OUTPUT[:-1]],
                         StructField("ids", BinaryType())])

    def emit(keys: list, ids: list, windows: int) -> tuple[pa.RecordBatch, int]:
        bounds = np.cumsum([0, *map(len, ids)])
        lengths = np.diff(bounds)
        doc, start, length, window, offset = pack_block(lengths, capacity).T
        data = np.concatenate(ids)
        # Pieces in the order of the output: gather their ids, then view as bytes.
        ends = np.cumsum(length)
        data = data[np.repeat(bounds[doc] + start - (ends - length), length) + np.arange(ends[-1])]
        cuts = np.concatenate([[0], ends]).astype(np.int32) * 4
        blobs = pa.Array.from_buffers(pa.binary(), len(doc),
                                      [None, pa.py_buffer(cuts), pa.py_buffer(data.astype("<u4"))])
        key = pa.concat_arrays(keys).take(pa.array(doc))
        columns = [start, length, lengths[doc], windows + window, offset]
        return pa.RecordBatch.from_arrays([key, *[pa.array(c, pa.int64()) for c in columns], blobs],
                                          schema.names), int(window.max()) + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path, whole)
        # Windows are numbered within the task, whose number leads.
        windows = TaskContext.get().partitionId() << 40
        keys, ids, size = [], [], 0
        for batch in batches:
            at = 0
            for part in runs(batch.column(1)):
                tokens, bounds = own.ids(part)
                tokens = np.insert(tokens, bounds[1:], np.uint32(END_ID))
                keys.append(batch.column(0).slice(at, len(part)))
                ids.extend(np.split(tokens, (bounds[1:] + np.arange(1, len(bounds)))[:-1]))
                at, size = at + len(part), size + len(tokens)
                if size >= BLOCK_WINDOWS * capacity:
                    out, n = emit(keys, ids, windows)
                    yield out
                    keys, ids, size, windows = [], [], 0, windows + n
        if size:
            yield emit(keys, ids, windows)[0]

    return rows.mapInArrow(packed, schema)
