"""Stream sources and exactly-once sinks for the streaming jobs.

Sinks are written from ``foreachBatch``: every micro-batch overwrites only
its own ``batch=<id>`` folder, so a micro-batch replayed after a crash
replaces its earlier partial output instead of adding to it. Readers see
the union of finished micro-batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S
from linewatch.sources import storage

BATCH = "batch"
GROUP = "group"  # folder of GROUP_SIZE micro-batches, so that no folder gets ever more entries to list
GROUP_SIZE = 1_000
MERGE_EVERY = 50
KEY_RANGE_WIDTH = 1_000_000
KEPT_SNAPSHOTS = 3


def table_glob(root: str, name: str) -> str:
    """A stream path for table ``name`` under ``root``, file or folder alike."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def telemetry_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Telemetry files as a stream, oldest file first, with the declared schema."""
    reader = spark.readStream.schema(S.TELEMETRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def inbox_stream(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.INBOX)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


class BatchTable:
    """An append-only Parquet table written one micro-batch at a time.

    A micro-batch has a folder of its own, so one that is repeated after a stop
    replaces its earlier output. ``merge`` copies finished micro-batches into
    few large files and leaves their folders as they are: a reader takes either
    the merged rows or the folders they came from, whatever stops halfway. The
    stream merges every ``merge_every`` micro-batches by itself, so readers and
    later micro-batches open a number of folders that grows with the logarithm
    of all micro-batches only.

    ``superseded`` names the folders that new readers pass over, for a clean-up
    once older readers have ended.
    """

    def __init__(self, path: str, schema: T.StructType, key: str | None = None,
                 range_width: int = KEY_RANGE_WIDTH, merge_every: int = MERGE_EVERY):
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.range_width = int(range_width)
        self.merge_every = int(merge_every)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batches/{GROUP}={batch_id // GROUP_SIZE}/{BATCH}={batch_id}"

    def _merged(self, spark: SparkSession) -> list[tuple[int, int, str]]:
        """(first, last, folder) of the merged micro-batches to read, in order and without gaps."""
        found = []
        for name in storage.list_dirs(spark, f"{self.path}/merged"):
            first, last, _ = name.split("-")
            found.append((int(first), int(last), f"{self.path}/merged/{name}"))
        found.sort(key=lambda m: (-m[1], m[2]))
        chosen, start = [], 0
        while True:
            best = next((m for m in found if m[0] == start and storage.committed(spark, m[2])), None)
            if best is None:
                return chosen
            chosen.append(best)
            start = best[1] + 1

    def _unmerged(self, spark: SparkSession, start: int) -> list[int]:
        """Finished micro-batches from ``start`` on."""
        ids: list[int] = []
        for group in storage.list_dirs(spark, f"{self.path}/batches"):
            if int(group.split("=")[1]) >= start // GROUP_SIZE:
                names = storage.list_dirs(spark, f"{self.path}/batches/{group}")
                ids += [int(name.split("=")[1]) for name in names]
        ids = sorted(i for i in ids if i >= start)
        # A micro-batch starts after the one before it has ended, so only the newest can be unfinished.
        return ids if not ids or storage.committed(spark, self._folder(ids[-1])) else ids[:-1]

    def _live(self, spark: SparkSession) -> tuple[list[tuple[int, int, str]], list[int]]:
        merged = self._merged(spark)
        return merged, self._unmerged(spark, merged[-1][1] + 1 if merged else 0)

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark, batch_id = df.sparkSession, int(batch_id)
        merged = self._merged(spark)
        if merged and batch_id <= merged[-1][1]:
            raise ValueError(f"{self.path} holds micro-batch {batch_id} already: it belongs to another checkpoint")
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(batch_id))
        if batch_id % self.merge_every == self.merge_every - 1:
            self.merge(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        merged, rest = self._live(spark)
        return self._load(spark, [m[2] for m in merged] + [self._folder(i) for i in rest])

    def merge(self, spark: SparkSession) -> None:
        """Copy finished micro-batches, and merged ones that are no more than these, into one folder.

        The newest micro-batch stays out, as the stream may have to repeat it.
        """
        merged, rest = self._live(spark)
        rest = rest[:-1]
        if not rest:
            return
        first, last, folders = (merged[-1][1] + 1 if merged else 0), rest[-1], [self._folder(i) for i in rest]
        while merged and merged[-1][1] - merged[-1][0] <= last - first:
            first, _, folder = merged.pop()
            folders.append(folder)
        if len(folders) == 1:
            return
        rows = self._load(spark, folders)
        # Files in order of the key let later look-ups skip most of them.
        rows = rows.repartitionByRange(self.key).sortWithinPartitions(self.key) if self.key else rows.hint("rebalance")
        rows.write.parquet(f"{self.path}/merged/{first}-{last}-{uuid.uuid4().hex[:12]}")

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders whose rows are read from a merged folder instead."""
        merged = self._merged(spark)
        used, end = {m[2] for m in merged}, merged[-1][1] if merged else -1
        names = storage.list_dirs(spark, f"{self.path}/merged")
        old = [f"{self.path}/merged/{n}" for n in names if int(n.split("-")[1]) <= end]
        return sorted(set(old) - used) + [self._folder(i) for i in self._unmerged(spark, 0) if i <= end]

    def unseen(self, df: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Rows of ``df`` whose ``key`` no earlier micro-batch wrote.

        A micro-batch that is repeated ignores its own output. For the table's
        key only the ranges present in ``df`` are looked up, as a filter that
        reaches the scan.
        """
        spark = df.sparkSession
        merged, rest = self._live(spark)
        folders = [m[2] for m in merged] + [self._folder(i) for i in rest if i < int(batch_id)]
        if not folders:
            return df
        seen = self._load(spark, folders).select(key)
        if self.key == key:
            number = F.floor(F.col(key) / F.lit(self.range_width)).cast("long")
            near = F.lit(False)
            for low, high in _spans(r[0] for r in df.select(number).distinct().collect() if r[0] is not None):
                near = near | F.col(key).between(low * self.range_width, (high + 1) * self.range_width - 1)
            seen = seen.where(near)
        return df.join(seen.distinct(), key, "left_anti")


def _spans(numbers) -> list[list[int]]:
    """[first, last] of each stretch of consecutive whole numbers."""
    spans: list[list[int]] = []
    for n in sorted(numbers):
        if spans and n == spans[-1][1] + 1:
            spans[-1][1] = n
        else:
            spans.append([n, n])
    return spans


class Snapshots:
    """A small table replaced each micro-batch; the newest committed copy wins."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema
        self.written: list[str] = []

    def _versions(self, spark: SparkSession) -> list[int]:
        out = []
        for name in storage.list_dirs(spark, self.path):
            if name.startswith(f"{BATCH}=") and storage.committed(spark, f"{self.path}/{name}"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/{BATCH}={int(batch_id)}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        # Copies that this run wrote and replaced go; the last few stay for readers.
        self.written = [p for p in self.written if p != path] + [path]
        while len(self.written) > KEPT_SNAPSHOTS:
            storage.remove_own(df.sparkSession, self.written.pop(0))

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest copy, or the newest one written before a micro-batch."""
        versions = [v for v in self._versions(spark) if before is None or v < before]
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH}={versions[-1]}")


def stored_cursor(spark: SparkSession, checkpoint: str, initial) -> int:
    """The start cursor kept beside a stream's checkpoint.

    On the first start ``initial()`` is evaluated once and saved; restarts
    with the same checkpoint read the saved value back.
    """
    path = f"{checkpoint.rstrip('/')}/_start_cursor"
    if storage.committed(spark, path):
        return int(spark.read.text(path).first()[0])
    value = int(initial())
    spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)
    return value
