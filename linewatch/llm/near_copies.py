"""Near-duplicate documents with circulant MinHash.

A document is its set of word shingles. Two permutations give its whole
signature: the first places every shingle on a circle, the second gives each
place a value, and coordinate k is the smallest value that the shingles meet
when the circle is shifted by k places. Signatures are cut into bands;
documents that agree in a band are candidates.

Candidates form clusters, and within each the Jaccard similarity of the full
sets decides which documents are linked. Documents with equal sets count
once, and no list of pairs is ever written. A large cluster is compared in
blocks of bounded size: first within each block, then one document for each
group found, which joins nearly all of a cluster of copies. Only documents
outside its largest group are then compared with all others, in pairs of
blocks, so a text is seldom sent more than a few times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewatch.llm.components import components, cut_lineage
from linewatch.llm.words import CASELESS, find_words, mix, runs, window_hashes
from linewatch.session import ship_package

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# At similarity 0.8 a pair agrees in none of the bands with probability 5e-6.
BANDS, ROWS = 40, 6
CIRCLE_BITS = 21
# Shingles that a block of a large cluster, or a group of small clusters, has on average.
BLOCK_SHINGLES = 1 << 20


@lru_cache(2)
def _circle(seed: int) -> np.ndarray:
    """The second permutation, as rows of values from each place on."""
    values = np.random.Generator(np.random.PCG64(seed)).permutation(1 << CIRCLE_BITS)
    values = values.astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([values, values[:BANDS * ROWS - 1]]), BANDS * ROWS)


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words
    is one shingle; one without words has none."""
    words = find_words(texts, CASELESS)
    starts, hashes = words.windows(size)
    bounds = np.searchsorted(starts, words.bounds)
    for i, n in enumerate(words.counts):
        if n >= size:
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])
        else:
            yield window_hashes(words.hashes, words.bounds[i:i + 1][:n], int(n))


def signature(hashes: np.ndarray, seed: int = 7) -> np.ndarray:
    """Coordinates of a non-empty set of shingle hashes."""
    # The first permutation mixes all 64 bits; the top ones are the place.
    places = (mix(hashes ^ np.uint64(seed)) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    least = None
    for at in range(0, len(places), 2048):
        part = _circle(seed)[places[at:at + 2048]].min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature."""
    key = np.zeros((len(signatures), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, row::ROWS])
    return key.view(np.int64)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in runs(batch.column(1)):
                sets = list(shingles(part, size))
                full = [s for s in sets if len(s)]
                keys = _band_keys(np.array([signature(s) for s in full], np.uint32)
                                  .reshape(len(full), BANDS * ROWS))
                sums = [[int(mix(s ^ np.uint64(salt)).sum().view(np.int64)) for s in sets]
                        for salt in (1, 2)]
                lengths = np.array([len(s) for s in sets])
                bounds = np.concatenate([[0], np.cumsum(lengths > 0)]) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(lengths, pa.int64()),
                     pa.array(sums[0], pa.int64()), pa.array(sums[1], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.ravel()))],
                    ["id", "n", "s1", "s2", "bands"])
                at += len(part)
    return sketch


def _joined(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that tie together all sets linked with each other. Only sets
    of different sides are compared, or all if there is one side."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(flat, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    bounds = np.searchsorted(flat[order], np.arange(flat.max() + 2))
    two_sides = side.min() != side.max()
    label, pairs, at = np.arange(len(sets)), [], np.cumsum(sizes) - sizes
    for i in range(len(sets)):
        if two_sides and side[i] != side.min():
            continue
        own = flat[at[i]:at[i] + sizes[i]]
        low, many = bounds[own], bounds[own + 1] - bounds[own]
        reach = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(owner[reach], minlength=len(sets))
        linked = 100 * common >= percent * (sizes[i] + sizes - common)
        if two_sides:
            linked &= side != side[i]
        linked &= label != label[i]
        for other in np.unique(label[linked]):
            pairs.append((i, int(np.flatnonzero(linked & (label == other))[0])))
            label[label == other] = label[i]
    return pairs


def _links(size: int, percent: int):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("block", "ascending"),
                               ("id", "ascending")]).combine_chunks()
        cluster = table["cluster"].to_numpy()
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        texts = table["text"].combine_chunks()
        found = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            sets = [s for part in runs(texts.slice(a, b - a)) for s in shingles(part, size)]
            found += [(ids[a + i], ids[a + j]) for i, j in _joined(sets, block[a:b], percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()),
                         "b": pa.array([y for _, y in found], pa.int64())})
    return links


def _task(*parts: Column | int) -> Column:
    return F.struct(*[(F.lit(p) if isinstance(p, int) else p).cast("long").alias(name)
                      for name, p in zip("xij", parts)]).alias("task")


def _in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (id, cluster, n) with the number of blocks of their cluster and the own one."""
    blocks = docs.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    return docs.join(blocks, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def _within_blocks(docs: DataFrame, found: DataFrame | None) -> DataFrame:
    """Every document once: with its block, or small clusters with others."""
    bins = max(1, (docs.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES)
    small = F.col("blocks") == 1
    placed = _in_blocks(docs).withColumn("task", F.when(small, _task(
        F.pmod(F.xxhash64("cluster"), F.lit(bins)), -1, -1)).otherwise(_task(F.col("cluster"), F.col("block"), -1)))
    return placed.withColumn("block", F.lit(0))


def _unjoined(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents of large clusters that fall into several groups, with their ``group``."""
    large = _in_blocks(docs).where("blocks > 1").drop("blocks", "block")
    grouped = large.join(found.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
    several = grouped.groupBy("cluster").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
    return grouped.join(several.select("cluster"), "cluster")


def _pairs_of_blocks(docs: DataFrame, partners: Column) -> DataFrame:
    """``docs`` (with ``block``) once for each block in the array ``partners`` they are compared with."""
    return docs.withColumn("other", F.explode(partners)).withColumn("task", _task(
        F.col("cluster"), F.least("block", "other"), F.greatest("block", "other")))


def _one_a_group(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One document for each group found within the blocks of a cluster."""
    firsts = _in_blocks(_unjoined(docs, found).where("id = group"))
    return _pairs_of_blocks(firsts, F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))


def _strays(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents outside the largest group of their cluster, with all others of it."""
    left = _unjoined(docs, found)
    sizes = left.groupBy("cluster", "group").agg(F.sum("n").alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max_by("group", F.struct("size", "group")).alias("main"))
    left = left.join(largest, "cluster").withColumn("stray", F.col("group") != F.col("main"))
    # Blocks of strays come first, from 0 on; blocks of the largest group follow.
    count = lambda own: F.ceil(F.sum(F.when(own, F.col("n")).otherwise(0)) / BLOCK_SHINGLES).cast("int")
    left = left.join(left.groupBy("cluster").agg(
        count(F.col("stray")).alias("strays"), count(~F.col("stray")).alias("others")), "cluster")
    within = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    left = left.withColumn("block", F.when(F.col("stray"), within("strays")).otherwise(F.col("strays") + within("others")))
    partners = F.col("strays") + F.when(F.col("stray"), F.col("others")).otherwise(0)
    return _pairs_of_blocks(left, F.sequence(F.lit(0), partners - 1))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS,
                similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of near-duplicate documents.

    One row per document: ``id`` (its integer ``doc_id``), ``n_shingles``,
    ``component`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether it is that document). Documents are linked if the Jaccard
    similarity of their sets of ``shingle_words``-word shingles, A-Z read as
    a-z, is at least ``similar_percent`` percent; shorter texts are one
    shingle. Empty and null texts are linked with nothing. Rows without an id
    are left out of the search and kept; repeated rows share their result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sketched = cut_lineage(rows.mapInArrow(
        _sketches(shingle_words), "id long, n long, s1 long, s2 long, bands array<long>"))
    # Documents with equal sets are one: the one with the smallest id.
    key = ["n", "s1", "s2"]
    own = cut_lineage(sketched.where("n > 0 and id is not null").groupBy(*key)
                      .agg(F.min(F.struct("id", "bands")).alias("d"))
                      .select(*key, "d.id", "d.bands"))
    banded = own.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("k")).where("k > 1")
    clusters = components(banded.join(shared, "band").select(F.col("id").alias("a"), "b"))
    clusters = clusters.union(clusters.select("label", "label").distinct()).toDF("id", "cluster")

    sized = cut_lineage(clusters.join(own.select("id", "n"), "id"))
    compare = lambda placed: placed.join(rows, "id").select("task", "cluster", "block", "id", "text") \
        .groupBy("task").applyInArrow(_links(shingle_words, similar_percent), "a long, b long")
    links, found = [], None
    for place in (_within_blocks, _one_a_group, _strays):
        placed = place(sized, found)
        if found is None or not placed.isEmpty():
            links.append(cut_lineage(compare(placed)))
            found = components(reduce(DataFrame.union, links))
    named = own.drop("bands").join(found, "id", "left").select(
        *[F.col(c).alias(f"_{c}") for c in key], F.coalesce("label", "id").alias("component"))
    same = [F.col(c) == F.col(f"_{c}") for c in key]
    # Documents without words are alike in their key, but belong to no group.
    filled = sketched.drop("bands").where("n > 0").join(named, same, "left")
    return (filled.unionByName(sketched.drop("bands").where("n = 0"), allowMissingColumns=True)
            .select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(),
                    F.coalesce("component", "id")).alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))
