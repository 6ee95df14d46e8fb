"""Table upkeep jobs: compacting telemetry and seeding the status dimension.

Both write a new *version* folder (``version=<n>``) of their table and never
touch earlier versions; readers take the newest committed version, so the
old table is replaced only once the new write has succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S
from linewatch.functions.timecols import utc_date
from linewatch.session import work_dir
from linewatch.sources import storage
from linewatch.sources import tables as TB

VERSION = "version"
COMPACT_SCHEMA = T.StructType(S.TELEMETRY.fields + [T.StructField("event_date", T.DateType())])


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in storage.list_dirs(spark, table_dir):
        if name.startswith(f"{VERSION}=") and storage.committed(spark, f"{table_dir}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    names = [n for n in storage.list_dirs(spark, table_dir) if n.startswith(f"{VERSION}=")]
    nxt = 1 + max([int(n.split("=", 1)[1]) for n in names], default=0)
    return f"{table_dir.rstrip('/')}/{VERSION}={nxt}"


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{VERSION}={versions[-1]}" if versions else None


def compacted(tel: DataFrame) -> DataFrame:
    """One row per event_id with its UTC event_date, range-clustered for writing.

    Range partitioning on (event_date, event_id) puts copies of an event in
    the same partition, so the dedupe needs no second shuffle, and each
    task writes one or two date folders of event_id-sorted files, whose
    row-group statistics then let cursor and range scans skip data.
    """
    dated = tel.select(*S.TELEMETRY_COLUMNS).withColumn("event_date", utc_date("timestamp"))
    return (dated.repartitionByRange("event_date", "event_id").distinct()
            .sortWithinPartitions("event_date", "event_id"))


def compact_telemetry(spark: SparkSession, tel: DataFrame, table_dir: str) -> str:
    """Write a new compacted version of telemetry; returns its folder."""
    path = next_version_path(spark, table_dir)
    compacted(tel).write.partitionBy("event_date").parquet(path)
    return path


def read_compacted(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_version_path(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], COMPACT_SCHEMA)
    return spark.read.schema(COMPACT_SCHEMA).parquet(path).select(*COMPACT_SCHEMA.fieldNames())


def telemetry_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact the folder's telemetry into a new table under the work folder."""
    table_dir = work_dir(spark, "telemetry_compact")
    compact_telemetry(spark, TB.telemetry(spark, root), table_dir)
    return read_compacted(spark, table_dir)


def seeded_reasons(stored: DataFrame, proposed: DataFrame) -> DataFrame:
    """Stored rows unchanged plus, per proposed code not stored, its first row.

    ``proposed`` has status_code, status_name, category and ``position``
    (its order in the proposal list).
    """
    fresh = proposed.join(stored.select("status_code"), "status_code", "left_anti")
    first = fresh.withColumn("_rn", F.row_number().over(
        Window.partitionBy("status_code").orderBy("position"))).where(F.col("_rn") == 1)
    cols = ["status_code", "status_name", "category"]
    return stored.select(*cols).unionByName(first.select(*cols))


def seed_reasons(spark: SparkSession, stored: DataFrame, proposed: DataFrame,
                 table_dir: str) -> str:
    """Write the seeded dimension as a new version of ``table_dir``."""
    path = next_version_path(spark, table_dir)
    seeded_reasons(stored, proposed).coalesce(1).write.parquet(path)
    return path


def read_reasons_version(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_version_path(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], S.REASONS)
    return spark.read.schema(S.REASONS).parquet(path)


TELEMETRY_COMPACT_SQL = """
SELECT DISTINCT *, CAST("timestamp" AS DATE) AS event_date FROM machine_telemetry
"""
