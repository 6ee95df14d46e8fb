"""Removal of passages that occur more than once in a corpus.

Only words at the positions of a difference cover, repeating with a period,
anchor a hash of the words that follow. Any two places of a text differ from
each other by a sum that the cover contains, so whatever the places of two
equal long passages, they share an anchor at the same distance from their
starts. Where an anchor occurs twice, it is extended: the full passages
around it are hashed, and those found twice are removed.

Documents are dealt into parts of bounded size. Each part sends the different
hashes it has to the tasks that count them and is told which occur elsewhere:
a passage costs a hash per part, however many copies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linewatch.llm.words import Words, covered, find_words, runs, sums, window_hashes
from linewatch.session import ship_package

PASSAGE_WORDS = 35
# Difference covers by period: every number below the period is the
# difference of two members modulo the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
PART_BYTES = (1 << 20, 64 << 20)
PARTS = 200

HASHES = "bucket int, part int, hashes binary"


def cover_for(size: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least two fifths of a passage."""
    period = max(p for p in COVERS if p - 1 <= 3 * size // 5)
    return period, COVERS[period]


def anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the anchors and the hashes of the words there."""
    period, cover = cover_for(size)
    place = np.arange(len(words)) - np.repeat(words.bounds[:-1], words.counts)
    length = size - period + 1
    at = np.flatnonzero(np.isin(np.arange(period), cover)[place % period]
                        & (words.left() >= length))
    return at, window_hashes(words.hashes, at, length)


def passages(words: Words, size: int, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the full passages around the anchors whose hash is in ``live``."""
    period, _ = cover_for(size)
    at, hashes = anchors(words, size)
    at = at[np.isin(hashes, live)]
    near = covered(len(words), np.maximum(at - period + 1, 0), at + 1)
    starts = np.flatnonzero(near & (words.left() >= size))
    return starts, window_hashes(words.hashes, starts, size)


def _dealt(part: int, hashes: list[np.ndarray], buckets: int) -> pa.Table:
    """The different hashes of a part by bucket; those it has several times come twice."""
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    values, bucket = values[order], bucket[order]
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({"bucket": pa.array(full, pa.int32()),
                     "part": pa.array(np.full(len(full), part), pa.int32()),
                     "hashes": pa.array([values[cuts[b]:cuts[b + 1]].tobytes() for b in full],
                                        pa.binary())})


def _repeated(table: pa.Table) -> pa.Table:
    """For each part, which of its hashes occur twice or more in all parts."""
    own = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
    values = np.concatenate(own)
    order = np.argsort(values)
    equal = np.diff(values[order]) == 0
    twice = np.zeros(len(values), bool)
    twice[order[1:]] = equal
    twice[order[:-1]] |= equal
    cuts = np.cumsum([len(h) for h in own])[:-1]
    out = [np.unique(h[t]).tobytes() for h, t in zip(own, np.split(twice, cuts))]
    return pa.table({"bucket": table["bucket"], "part": table["part"],
                     "hashes": pa.array(out, pa.binary())})


def _told(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64),
                           *[np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]])


def cut_words(words: Words, gone: np.ndarray) -> list[bytes]:
    """The texts without the marked words and the white space after them."""
    keep = np.ones(len(words.data), bool)
    if gone.any():
        follows = np.concatenate([words.first[1:], [len(words.data)]])
        ends = np.minimum(follows, np.repeat(words.offsets[1:], words.counts))
        keep &= ~covered(len(words.data), words.first[gone], ends[gone])
    left = words.data[keep].tobytes()
    cuts = np.concatenate([[0], np.cumsum(keep)])[words.offsets].tolist()
    return [left[a:b] for a, b in zip(cuts, cuts[1:])]


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and how many words
    each text had (``n_words``) and lost (``n_removed``); columns of these
    names are replaced.

    A passage is ``passage_words`` consecutive words, split at white space and
    compared exactly. All its occurrences go if its words also start anywhere
    else, in the same text or another; every occurrence is judged on the texts
    as they came. Null texts stay null; short texts stay as they are. Repeated
    rows are documents of their own and so lose what they have in common.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*[c for c in ("n_words", "n_removed") if c != text])
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    most = min(max(total // PARTS, PART_BYTES[0]), PART_BYTES[1])
    n = max(1, -(-total // most))
    part = "part"
    while part in docs.columns:
        part += "_"
    dealt = docs.withColumn(part, F.pmod(F.xxhash64(doc_id), F.lit(n)).cast("int"))
    schema = StructType([StructField(text, StringType()) if f.name == text else f
                         for f in docs.schema]
                        + [StructField(c, LongType()) for c in ("n_words", "n_removed")])
    read = lambda table: runs(table[text].combine_chunks().cast(pa.binary()))

    def send_anchors(table: pa.Table) -> pa.Table:
        return _dealt(table[part][0].as_py(),
                      [anchors(find_words(t), passage_words)[1] for t in read(table)], n)

    def send_passages(table: pa.Table, live: pa.Table) -> pa.Table:
        known = _told(live)
        if len(known) == 0:
            return _dealt(0, [], n)
        return _dealt(table[part][0].as_py(), [passages(find_words(t), passage_words, known)[1]
                                               for t in read(table)], n)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        twice = _told(found)
        texts, counts, gone = [], [], []
        for t in read(table):
            words = find_words(t)
            starts, hashes = words.windows(passage_words)
            starts = starts[np.isin(hashes, twice)]
            marked = covered(len(words), starts, starts + passage_words)
            texts += cut_words(words, marked)
            counts.append(words.counts)
            gone.append(sums(marked, words.bounds))
        whole = pa.array(texts, pa.binary()).cast(pa.string())
        if table[text].null_count:
            whole = pc.if_else(table[text].combine_chunks().is_null(), None, whole)
        table = table.set_column(table.column_names.index(text), text, whole).drop_columns(part)
        none = [np.zeros(0, np.int64)]
        return (table.append_column("n_words", pa.array(np.concatenate(counts or none), pa.int64()))
                .append_column("n_removed", pa.array(np.concatenate(gone or none), pa.int64())))

    by_part = dealt.groupBy(part)
    live = (by_part.applyInArrow(send_anchors, HASHES)
            .groupBy("bucket").applyInArrow(_repeated, HASHES))
    found = (by_part.cogroup(live.groupBy("part")).applyInArrow(send_passages, HASHES)
             .groupBy("bucket").applyInArrow(_repeated, HASHES))
    return by_part.cogroup(found.groupBy("part")).applyInArrow(cut, schema)
