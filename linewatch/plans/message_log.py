"""The record of gateway messages taken into telemetry.

Each ingest run first writes what it decided as one folder ``run=<n>``: every
message it took, with its new event_id if accepted or the first failing field
if rejected. Only then are the accepted rows appended to the telemetry table,
and the run is marked as stored. After a stop, a decided run is never decided
again; the rows that the table still lacks are appended, so no message is lost
or stored twice. The record is the quarantine and the memory of message ids as
well.

Appends are plain files beside the ones already there, which is the layout that
every report reads. One ingest at a time may write to a telemetry table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S
from linewatch.operators import ingest as I
from linewatch.session import materialize
from linewatch.sources import storage

RUN = "run="
STORED = "_STORED"
SUMMARISED = "_SUMMARISED"
TAKEN = T.StructType([
    T.StructField("inbox_id", T.LongType()), T.StructField("device_msg_id", T.StringType()),
    T.StructField("gateway_id", T.StringType()), T.StructField("field", T.StringType()),
    *S.TELEMETRY.fields])


class MessageLog:
    def __init__(self, spark: SparkSession, path: str, telemetry_path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.telemetry_path = telemetry_path

    def _folder(self, run: int) -> str:
        return f"{self.path}/{RUN}{int(run)}"

    def started(self) -> list[int]:
        """Numbers of all runs, unfinished ones included, in ascending order."""
        return sorted(int(name.removeprefix(RUN)) for name in storage.list_dirs(self.spark, self.path)
                      if name.startswith(RUN))

    def decided(self, run: int) -> bool:
        return storage.committed(self.spark, self._folder(run))

    def read(self, runs: list[int] | None = None) -> DataFrame:
        """Messages taken by ``runs``, or by all."""
        folders = [self._folder(r) for r in (self.started() if runs is None else runs) if self.decided(r)]
        if not folders:
            return self.spark.createDataFrame([], TAKEN)
        return self.spark.read.schema(TAKEN).parquet(*folders)

    def rejected(self) -> DataFrame:
        """The quarantine: messages not accepted, with their first failing field."""
        return self.read().where("field is not null").select(
            "inbox_id", "device_msg_id", "gateway_id", "field")

    def accepted(self, *runs: int, also: tuple[str, ...] = ()) -> DataFrame:
        """The telemetry rows of some runs, with the columns ``also`` of their messages."""
        return self.read(list(runs)).where("field is null").select(*also, *S.TELEMETRY_COLUMNS)

    def not_summarised(self) -> list[int]:
        """Runs since the last one whose hours were brought up to date in the summary, newest first."""
        runs = []
        for run in reversed(self.started()):
            if storage.exists(self.spark, f"{self._folder(run)}/{SUMMARISED}"):
                break
            runs.append(run)
        return runs

    def summarised(self, run: int) -> None:
        """Note that the hours of all runs up to ``run`` are up to date."""
        storage.touch(self.spark, f"{self._folder(run)}/{SUMMARISED}")

    def last_event_id(self) -> int:
        """The largest event_id given so far (0 if none); ids rise from run to run."""
        for run in reversed(self.started()):
            last = self.accepted(run).agg(F.max("event_id")).first()[0]
            if last is not None:
                return int(last)
        return 0

    def take(self, firsts: DataFrame, reasons: DataFrame, after_id: int, run: int) -> None:
        """Validate first deliveries and record them as ``run``, with event ids after ``after_id``."""
        checked = materialize(I.validate(firsts, reasons))
        numbered = I.numbered(I.accepted(checked, "device_msg_id", "gateway_id"), after_id)
        rejects = checked.where("field is not null").select("inbox_id", "device_msg_id", "gateway_id", "field")
        (numbered.unionByName(rejects, allowMissingColumns=True).select(*TAKEN.fieldNames())
         .write.mode("overwrite").parquet(self._folder(run)))

    def store(self, run: int, resumed: bool = False) -> None:
        """Append the accepted rows of a decided run to telemetry, once.

        Only a ``resumed`` run, one decided before a stop, can have rows in the
        table already; its ids are looked up there.
        """
        marker = f"{self._folder(run)}/{STORED}"
        if storage.exists(self.spark, marker):
            return
        rows = self.accepted(run)
        least = rows.agg(F.min("event_id")).first()[0]
        if least is not None:
            if resumed:
                stored = self.spark.read.schema(S.TELEMETRY).parquet(self.telemetry_path)
                rows = rows.join(stored.where(F.col("event_id") >= least).select("event_id"),
                                 "event_id", "left_anti")
            rows.write.mode("append").parquet(self.telemetry_path)
        storage.touch(self.spark, marker)
