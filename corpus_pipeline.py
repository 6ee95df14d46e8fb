"""From a raw corpus to training windows, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the
last return the columns of ``docs``; each stage's result is written as Parquet
and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewatch.llm import near_copies, packing, repetition, substrings, winnowing
from linewatch.session import work_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = repetition.quality_rules(docs, result="_quality")
    return judged.where("_quality.kept").drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Rows alike in id and text are one document, so that the next stage does not
    take all of its text for a repeated passage.
    """
    extra = near_copies.near_copies(docs).where("not kept").select(F.col("id").alias("doc_id"))
    left = docs.join(extra, "doc_id", "left_anti")
    # The join has brought rows of one id together already.
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return left.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    cut = substrings.drop_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return winnowing.find_leaks(docs, items, result="_leaks").where("_leaks.n_hit = 0").drop("_leaks")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows of what is left."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
