"""Streaming feeds: breakdown alerts, the quality gate, live status and the
recent-event feed, and a stream that starts after the stored history.

Each job is a streaming DataFrame plus a ``foreachBatch`` writer into an
exactly-once sink (see ``io``). Copies of an event are dropped within a
micro-batch, and against earlier micro-batches by an anti join with the
sink restricted to the micro-batch's event ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S
from linewatch.functions import alerts as A
from linewatch.functions.sizing import small_side
from linewatch.operators import events as E
from linewatch.operators import status as ST
from linewatch.sources import storage
from linewatch.streaming import io

BREAKDOWN_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("line_id", T.StringType()),
    T.StructField("machine_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()), T.StructField("status_name", T.StringType()),
    T.StructField("lost_seconds", T.DecimalType(6, 2))])
ENRICHED_SCHEMA = T.StructType(S.TELEMETRY.fields + [
    T.StructField("status_name", T.StringType()), T.StructField("category", T.StringType())])
STATUS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("line_id", T.StringType()), T.StructField("machine_id", T.StringType()),
    T.StructField("status_name", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("good_units", T.IntegerType()), T.StructField("defect_units", T.IntegerType()),
    T.StructField("cycle_time_sec", T.DecimalType(6, 2))])
LIVE_STATUS_SCHEMA = T.StructType(
    [STATUS_SCHEMA[c] for c in ["line_id", "machine_id", "event_id", "timestamp", "status_name",
                                "category", "good_units", "defect_units", "cycle_time_sec"]]
    + [T.StructField("health", T.StringType())])


def _start(stream: DataFrame, writer_fn, checkpoint: str, available_now: bool,
           processing_time: str, output_mode: str = "append"):
    w = stream.writeStream.outputMode(output_mode) \
        .option("checkpointLocation", checkpoint).foreachBatch(writer_fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def breakdowns(telemetry: DataFrame, reasons: DataFrame) -> DataFrame:
    """One alert per unplanned-downtime event whose cycle time passes the gate."""
    joined = E.enrich(telemetry, reasons)
    hits = joined.where((F.col("category") == S.UNPLANNED) & (F.col("cycle_time_sec") > 0))
    return hits.select("event_id", *S.KEY, "timestamp", "status_code", "status_name",
                       F.col("cycle_time_sec").alias("lost_seconds"))


def start_breakdown_alerts(spark: SparkSession, source: str, reasons: DataFrame,
                           alerts_path: str, checkpoint: str, available_now: bool = False,
                           processing_time: str = "2 seconds",
                           max_files_per_trigger: int | None = None):
    table = io.BatchTable(alerts_path, BREAKDOWN_SCHEMA, key="event_id")

    def write(df: DataFrame, batch_id: int) -> None:
        table.write(table.unseen(df.dropDuplicates(["event_id"]), "event_id", batch_id), batch_id)
    stream = breakdowns(io.telemetry_stream(spark, source, max_files_per_trigger), reasons)
    return _start(stream, write, checkpoint, available_now, processing_time)


def distinct_events_table(path: str) -> io.BatchTable:
    return io.BatchTable(path, S.TELEMETRY, key="event_id")


def start_distinct_events(spark: SparkSession, source: str, events_path: str, checkpoint: str,
                          available_now: bool = False, processing_time: str = "1 minute",
                          max_files_per_trigger: int | None = None):
    """Keep a telemetry table with one row per event_id, reading every file once."""
    table = distinct_events_table(events_path)

    def write(df: DataFrame, batch_id: int) -> None:
        table.write(table.unseen(df.dropDuplicates(["event_id"]), "event_id", batch_id), batch_id)
    return _start(io.telemetry_stream(spark, source, max_files_per_trigger), write, checkpoint,
                  available_now, processing_time)


def known_once(events: DataFrame, reasons: DataFrame) -> DataFrame:
    """One row per event with a known status, without the status names, which are cheaper to add later."""
    known = small_side(reasons.select("status_code"))
    return events.join(known, "status_code", "left_semi").select(*S.TELEMETRY_COLUMNS).dropDuplicates(["event_id"])


def start_quality_gate(spark: SparkSession, source: str, reasons: DataFrame, passed_path: str,
                       quarantine_path: str, checkpoint: str, available_now: bool = False,
                       processing_time: str = "2 seconds",
                       max_files_per_trigger: int | None = None):
    """Joined events split into those passing the cycle-time gate and a quarantine."""
    passed = io.BatchTable(passed_path, ENRICHED_SCHEMA, key="event_id")
    quarantine = io.BatchTable(quarantine_path, ENRICHED_SCHEMA, key="event_id")

    def write(df: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds two sinks, so it is cached for the two writes.
        batch = known_once(df, reasons).persist()
        try:
            ok = F.coalesce(E.passes_gate(), F.lit(False))
            for table, rows in ((passed, batch.where(ok)), (quarantine, batch.where(~ok))):
                table.write(E.enrich(table.unseen(rows, "event_id", batch_id), reasons), batch_id)
        finally:
            batch.unpersist()
    return _start(io.telemetry_stream(spark, source, max_files_per_trigger), write, checkpoint,
                  available_now, processing_time)


def start_after_history(spark: SparkSession, source: str, events_path: str, checkpoint: str,
                        available_now: bool = False, processing_time: str = "2 seconds",
                        max_files_per_trigger: int | None = None):
    """Handle only events stored after the first start.

    The cursor is the largest stored event_id at the first start, saved with
    the checkpoint; a restart reuses it, so rows at or below it are never
    handled, even if they arrive later.
    """
    def initial():
        if not _has_files(spark, source):
            return 0
        return E.high_water_mark(spark.read.schema(S.TELEMETRY).parquet(source)).first()[0]
    cursor = io.stored_cursor(spark, checkpoint, initial)
    table = io.BatchTable(events_path, S.TELEMETRY, key="event_id")

    def write(df: DataFrame, batch_id: int) -> None:
        table.write(table.unseen(df.dropDuplicates(["event_id"]), "event_id", batch_id), batch_id)
    stream = E.after_cursor(io.telemetry_stream(spark, source, max_files_per_trigger), cursor)
    return _start(stream, write, f"{checkpoint}/query", available_now, processing_time)


def start_recent_feed(spark: SparkSession, source: str, reasons: DataFrame, feed_path: str,
                      checkpoint: str, n: int = 10, available_now: bool = False,
                      processing_time: str = "2 seconds",
                      max_files_per_trigger: int | None = None):
    """Keep a snapshot of the ``n`` newest joined events by event_id."""
    feed = io.Snapshots(feed_path, STATUS_SCHEMA)

    def write(df: DataFrame, batch_id: int) -> None:
        spark_ = df.sparkSession
        merged = feed.latest(spark_, before=batch_id).unionByName(df)
        newest = ST.newest_distinct(merged, n)
        feed.write(newest, batch_id)
    stream = E.enrich(io.telemetry_stream(spark, source, max_files_per_trigger), reasons) \
        .select(*ST.STATUS_COLUMNS)
    return _start(stream, write, checkpoint, available_now, processing_time)


def live_status_stream(telemetry: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per machine, the joined event with the highest event_id seen so far.

    A streaming aggregate whose state holds one row per machine.
    """
    latest = ST.latest_status(E.enrich(telemetry, reasons))
    return latest.select(*S.KEY, "event_id", "timestamp", "status_name", "category",
                         "good_units", "defect_units", "cycle_time_sec",
                         A.health().alias("health"))


def start_live_status(spark: SparkSession, source: str, reasons: DataFrame, status_path: str,
                      checkpoint: str, available_now: bool = False,
                      processing_time: str = "2 seconds",
                      max_files_per_trigger: int | None = None):
    table = io.Snapshots(status_path, LIVE_STATUS_SCHEMA)
    stream = live_status_stream(io.telemetry_stream(spark, source, max_files_per_trigger), reasons)
    return _start(stream, lambda df, batch_id: table.write(df, batch_id), checkpoint,
                  available_now, processing_time, output_mode="complete")


def _has_files(spark: SparkSession, source: str) -> bool:
    return bool(storage.glob_names(spark, source))
