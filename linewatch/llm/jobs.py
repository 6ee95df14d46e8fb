"""Corpus jobs over a folder of tables: each takes ``(spark, root)``.

The folder holds ``documents`` (doc_id, text, ...), ``benchmark`` (item_id,
text), ``pages`` (page_id, url), ``labels`` (doc_id, quality, toxic) and
``conversations`` (conv_id, turn, role, text) as Parquet. Each job applies an
operator of this package to a whole table and reports its result per row in
short columns: counts, verdicts and digests of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewatch.llm import (best_fit, chat, line_quality, near_copies, packing, periodic, repetition,
                           spelling, substrings, tokens, toxicity, urls, winnowing)

# Which hosts and paths of a crawl are wanted; the longest fitting rule wins.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _one_spaced(text: str) -> Column:
    """The words of a text joined by one space."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words each document loses because their passage occurs elsewhere too, and a
    digest of the words it keeps."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return substrings.drop_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(_one_spaced("text"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of every document and whether the quality rules keep it."""
    return repetition.quality_rules(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept",
                                             "repeated_words", "longest_repeat")])


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of two words."""
    return near_copies.near_copies(table(spark, root, "documents"), shingle_words=2).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    hit = F.col("leaks")
    return winnowing.find_leaks(table(spark, root, "documents").select("doc_id", "text"),
                                table(spark, root, "benchmark")).select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"),
        (hit.n_hit > 0).alias("contaminated"))


def token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = tokens.count_tokens(table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training windows, with a
    checksum of its token ids."""
    return packing.pack(table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(_fold(3) != 1)
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"), "toxicity.spans")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(_fold(4) != 2)
    return line_quality.score_quality(docs, labels).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages of a crawl to take by their url alone."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "chance")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations with the standard template and reads them back: turns and
    learned text as digests, and the length of the formatted text."""
    read = F.col("read")
    return chat.read_back(chat.format_conversations(conversations)).select(
        "conv_id", F.size(read.turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(read.turns, lambda t: F.concat(
            t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(read.learned).cast("long").alias("loss_chars"),
        F.sha2(read.learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest one, and digests of
    all of them and of the text with one period left of each."""
    found = F.col("periodic")
    # The greatest length, then the smallest start, then the smallest period.
    longest = F.array_max(F.transform(found.runs, lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform(found.runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size(found.runs).cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(found.collapsed, 256).alias("collapsed_sha256"))


def best_fit_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in windows filled by best fit, with
    a checksum of its token ids."""
    return best_fit.pack_best_fit(table(spark, root, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
