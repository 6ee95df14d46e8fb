"""Readers for the warehouse tables, always with the declared schema.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. Each reader projects nothing itself: Catalyst prunes
columns and pushes filters into the scan from whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(root, name))


def require_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if any file of a table lacks a column of ``schema``.

    Only file footers are read, by Spark's tasks.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    for name in files:
        missing = set(schema.fieldNames()) - set(spark.read.parquet(name).columns)
        if missing:
            raise ValueError(f"{name} lacks the columns {sorted(missing)}")


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_telemetry")


def reasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "downtime_reasons")


def standards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_standards")


def inbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_inbox")


def summary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_production_summary")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "etl_run_log")


def summary_between(spark: SparkSession, path: str, from_hour, to_hour) -> DataFrame:
    """Stored summary rows with ``from_hour <= hour_bucket < to_hour``.

    The range predicate reaches the Parquet scan as a pushed filter, so row
    groups (and date partitions of a partitioned summary) outside it are
    skipped by their statistics.
    """
    df = spark.read.schema(S.SUMMARY).parquet(path)
    return df.where((F.col("hour_bucket") >= F.lit(from_hour).cast("timestamp"))
                    & (F.col("hour_bucket") < F.lit(to_hour).cast("timestamp")))
