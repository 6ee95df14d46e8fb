"""Live alerts that remember each machine: on gateway messages, and on silence.

Both jobs keep one small row per machine, replaced with every micro-batch. A
micro-batch starts from the rows before it and overwrites its own output, so one
that is repeated after a stop gives the same alerts again, none lost or doubled.
Within a micro-batch a machine's events are worked on in ranges of ids (see
``operators.scans``), so it may hold any share of a long backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S
from linewatch.functions import alerts as A
from linewatch.operators import alerts as AL
from linewatch.operators import events as E
from linewatch.operators import scans
from linewatch.session import materialize
from linewatch.streaming import ingest, io

MESSAGE_ALERTS = T.StructType(
    [T.StructField("inbox_id", T.LongType())]
    + [AL.ALERT_SCHEMA[c] for c in ("line_id", "machine_id", "timestamp", "status_name", "category",
                                    "alert_type", "severity", "streak")])
STREAKS = T.StructType([*MESSAGE_ALERTS.fields[1:3], T.StructField("start", T.LongType())])

SILENCE_HOURS = 1.0
SILENCES = T.StructType([*MESSAGE_ALERTS.fields[1:3], T.StructField("silent_from", T.TimestampType()),
                         T.StructField("resumed_at", T.TimestampType())])
LAST_SEEN = T.StructType([*MESSAGE_ALERTS.fields[1:3], T.StructField("last_seen", T.TimestampType()),
                          T.StructField("silent", T.BooleanType())])


def read_message_alerts(spark: SparkSession, path: str) -> DataFrame:
    return io.BatchTable(f"{path}/alerts", MESSAGE_ALERTS).read(spark)


def start_inbox_alerts(spark: SparkSession, inbox_source: str, reasons: DataFrame, telemetry_path: str,
                       messages_path: str, alerts_path: str, checkpoint: str,
                       threshold: int = A.DEFAULT_SPIKE_THRESHOLD, **trigger):
    """Store gateway messages as telemetry and classify them as they arrive.

    Streaks of defects start at 0 with the first message, follow the order of
    inbox_id and never expire. ``trigger`` and the rest: see ``ingest.start_ingest``.
    """
    alerts = io.BatchTable(f"{alerts_path}/alerts", MESSAGE_ALERTS)
    streaks = io.Snapshots(f"{alerts_path}/streaks", STREAKS)

    def classify(rows: DataFrame, batch_id: int) -> None:
        before = streaks.latest(spark, before=batch_id)
        # New event ids follow the order of inbox_id.
        ruled = E.enrich(rows, reasons).withColumn("_rule", A.rule())
        counted = materialize(scans.reset_counter(ruled, A.increments(), A.resets(), "streak", start=before))
        alerts.write(AL.classify(counted, threshold), batch_id)
        now = counted.groupBy(*S.KEY).agg(F.max_by("streak", "event_id").alias("start"))
        streaks.write(before.join(now, S.KEY, "left_anti").unionByName(now), batch_id)

    return ingest.start_ingest(spark, inbox_source, reasons, telemetry_path, messages_path, checkpoint,
                               then=classify, **trigger)


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """Alerts of machines that are silent now (``resumed_at`` null) or were."""
    ended = io.BatchTable(f"{path}/ended", SILENCES).read(spark)
    now = io.Snapshots(f"{path}/machines", LAST_SEEN).latest(spark).where("silent").select(
        *S.KEY, F.col("last_seen").alias("silent_from"))
    # Between the writes of a micro-batch a silence may be ended and still open.
    return ended.unionByName(now.join(ended, now.columns, "left_anti"), allowMissingColumns=True)


def start_silence_alerts(spark: SparkSession, source: str, alerts_path: str, checkpoint: str,
                         threshold_hours: float = SILENCE_HOURS, available_now: bool = False,
                         processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Raise an alert when a machine sends nothing for longer than the threshold.

    Time is told by the newest event of all machines, so no alert is raised when
    the whole plant is silent. The alert is completed when the machine reports
    again. Late events and copies change nothing.
    """
    ended = io.BatchTable(f"{alerts_path}/ended", SILENCES)
    machines = io.Snapshots(f"{alerts_path}/machines", LAST_SEEN)
    longest = F.lit(round(threshold_hours * 3_600_000_000))
    beyond = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) > longest

    def watch(batch: DataFrame, batch_id: int) -> None:
        before = machines.latest(spark, before=batch_id).select(*S.KEY, "last_seen")
        events = batch.select("event_id", *S.KEY, "timestamp")
        seen = materialize(scans.max_before(events, "timestamp", "_earlier").join(before, S.KEY, "left"))
        silent_from = F.greatest("_earlier", "last_seen")
        ended.write(seen.where(beyond(F.col("timestamp"), silent_from)).select(
            *S.KEY, silent_from.alias("silent_from"), F.col("timestamp").alias("resumed_at")), batch_id)
        latest = (before.unionByName(seen.select(*S.KEY, F.col("timestamp").alias("last_seen")))
                  .groupBy(*S.KEY).agg(F.max("last_seen").alias("last_seen")))
        newest = latest.agg(F.unix_micros(F.max("last_seen"))).first()[0]
        machines.write(latest.withColumn(
            "silent", beyond(F.timestamp_micros(F.lit(newest)), F.col("last_seen"))), batch_id)

    query = io.telemetry_stream(spark, source, max_files_per_trigger).writeStream \
        .option("checkpointLocation", checkpoint).foreachBatch(watch)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=processing_time)
    return query.start()
