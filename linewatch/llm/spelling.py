"""Spelling variants: words one edit apart, and the usual form of each.

Words are cut into chunks, asymmetrically. One edit touches a single place, so
of two disjoint chunks of the shorter word one is left whole in the longer word,
at the same place or shifted by one; and of the two chunks of the other half,
again one. The shorter word contributes these pairs of chunks, which leave out
one of its four parts; the longer word contributes the grams at all places where
such chunks of a partner can lie. Equal pairs are joined, and an exact test of
what they leave out decides. With three quarters of a word in the key, no key
is shared by many words, however large the vocabulary.

Only the vocabulary is shuffled: words are counted where their text is read, and
all of the work is done by built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewatch.llm.components import cut_lineage

NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
# The usual form of a word is at least so many times as frequent.
FORM_RATIO = 2
PARTS = 4


def count_words(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences ``n``. A word is a
    run of Latin letters with A-Z read as a-z; null texts have none."""
    found = docs.select(F.explode(F.split(F.col(text), NOT_LETTERS)).alias("word"))
    written = found.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Each spelling is put in lower case once, not each occurrence.
    word = F.translate("word", ascii_uppercase, ascii_lowercase)
    return written.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _bound(length: Column, part: Column | int) -> Column:
    """Where a part of a word of this length begins."""
    return F.floor(length * part / PARTS).cast("int")


def _keyed(words: DataFrame, *lengths: Column) -> DataFrame:
    """A row for each part of a word of one of the ``lengths``: ``key`` stands for
    the chunks around that part which such a word shares with ``word`` if one
    edit within the part separates them."""
    keys = [F.struct(F.lit(part).alias("part"), F.xxhash64(
        F.lit(part), length, F.left("word", _bound(length, part)),
        F.right("word", length - _bound(length, part + 1))).alias("key"))
        for length in lengths for part in range(PARTS)]
    return words.select("word", "n", F.inline(F.array(*keys)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words (``word``, ``n``) one inserted, deleted or
    replaced character apart, in both directions: ``word``, ``near``, ``near_n``."""
    size = F.length("word")
    short = _keyed(words, size).toDF("short", "short_n", "part", "key")
    longer = _keyed(words, size, size - 1).drop("part")
    same_size = F.length("short") == size
    reach = _bound(F.length("short"), F.col("part") + 1)
    pairs = short.join(longer, "key").where(
        (F.levenshtein("short", "word", 1) == 1)
        # Each pair is wanted once: of equally long words in one order, and of a letter
        # inserted among equal ones, which fits several parts, only the first place.
        & F.when(same_size, F.col("short") < F.col("word"))
        .otherwise((F.col("part") == PARTS - 1) | (F.left("short", reach) != F.left("word", reach))))
    near = lambda word, other, n: F.struct(F.col(word).alias("word"), F.col(other).alias("near"),
                                           F.col(n).alias("near_n"))
    return pairs.select(F.inline(F.array(near("short", "word", "n"), near("word", "short", "short_n"))))


def roots(forms: DataFrame) -> DataFrame:
    """The end ``root`` of the chain of forms that starts at each ``word``.

    Every step doubles the reach of all chains; forms never lead in a circle.
    """
    reach = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(reach.join(further, "root", "left"))
        reach = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return reach


def spelling_variants(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS,
                      min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word of at least ``min_chars`` letters found ``min_count`` times or more.

    ``word``, its count ``n``, ``n_near`` (other such words one edit apart),
    ``form`` and ``form_n`` (the most frequent of those, the first by code point
    among equals, if at least ``ratio``, 2 or more, times as frequent, else
    null), and ``root`` (where following forms ends; the word itself if it has
    none). Repeated rows count each time; null texts have no words.
    """
    words = cut_lineage(count_words(docs, text, min_chars, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
