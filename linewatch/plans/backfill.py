"""Resumable alert backfill over a long telemetry history, range by range.

Joined events are processed in consecutive event_id ranges of ``chunk``
ids, in ascending order. Each range starts from the per-machine state left
by the previous ranges (streak and last event_id) and has its own alerts and
its own state after it. Up to ``RANGES_AT_ONCE`` ranges share one pass, which
carries the streaks from range to range inside it, so a long history costs few
passes and a stop loses one at most.

A range is finished once its state is committed. A restarted job does the
newest finished range again, since it may have grown, and goes on from
there; a range done twice overwrites its own alerts. Every pass reads its
inputs from written tables, so lineage never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S
from linewatch.functions import alerts as A
from linewatch.operators import alerts as AL
from linewatch.operators import events as E
from linewatch.operators import scans
from linewatch.session import work_dir
from linewatch.sources import storage
from linewatch.sources import tables as TB

DEFAULT_CHUNK = 1_000_000
BACKFILL_COLUMNS = ["event_id", "line_id", "machine_id", "alert_type", "severity", "streak"]
STATE_SCHEMA = T.StructType([
    T.StructField("line_id", T.StringType()), T.StructField("machine_id", T.StringType()),
    T.StructField("streak", T.LongType()), T.StructField("last_event_id", T.LongType())])
RANGE_DIR = "range="
RANGES_AT_ONCE = 64


def _range_path(base: str, kind: str, r: int) -> str:
    return f"{base}/{kind}/{RANGE_DIR}{r}"


def finished_ranges(spark: SparkSession, base: str) -> list[int]:
    """Ranges whose state is committed, in ascending order."""
    names = [n for n in storage.list_dirs(spark, f"{base}/state") if n.startswith(RANGE_DIR)]
    return sorted(int(n.removeprefix(RANGE_DIR)) for n in names
                  if storage.committed(spark, f"{base}/state/{n}"))


def _state(spark: SparkSession, base: str, r: int | None) -> DataFrame:
    if r is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(_range_path(base, "state", r))


def _number(chunk: int):
    return F.floor(F.col("event_id") / F.lit(chunk)).cast("long")


def _write_ranges(rows: DataFrame, path: str) -> None:
    """Replace the folders of the ranges in ``rows``, and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("range").parquet(path)


def _continue_history(events: DataFrame, state: DataFrame, base: str, ranges: list[int], chunk: int,
                      threshold: int) -> None:
    """Write the alerts of ``ranges`` and the state after each, starting from ``state``."""
    spark = events.sparkSession
    start = state.select(*S.KEY, F.col("streak").alias("start"))
    if len(ranges) == 1:  # the usual micro-batch: nothing to carry within it
        alerts = AL.classify(AL.continue_streaks(events, start), threshold).select(*AL.ALERT_COLUMNS)
    else:
        alerts = AL.event_alerts(events, threshold, min(chunk, scans.DEFAULT_RANGE_WIDTH), start)
    alerts = alerts.withColumn("range", _number(chunk))
    # One file for each million ids of a range.
    _write_ranges(alerts.repartition("range", _number(scans.DEFAULT_RANGE_WIDTH)), f"{base}/alerts")

    written = spark.read.schema(AL.ALERT_SCHEMA).parquet(*[_range_path(base, "alerts", r) for r in ranges])
    latest = written.groupBy(*S.KEY, _number(chunk).alias("_from")).agg(
        F.max(F.struct("event_id", "streak")).alias("_last"))
    moved = latest.select(*S.KEY, F.col("_last.streak").alias("streak"),
                          F.col("_last.event_id").alias("last_event_id"), "_from")
    # A machine's state holds until the next range in which it has events.
    until = F.lead("_from").over(Window.partitionBy(*S.KEY).orderBy("_from"))
    states = state.withColumn("_from", F.lit(ranges[0] - 1).cast("long")).unionByName(moved).withColumn("_until", until)
    number = F.explode(F.array(*[F.lit(r).cast("long") for r in ranges]))
    holds = (F.col("range") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("range") < F.col("_until")))
    _write_ranges(states.withColumn("range", number).where(holds).drop("_from", "_until").repartition("range"),
                  f"{base}/state")
    for r in ranges:
        storage.touch(spark, f"{_range_path(base, 'state', r)}/_SUCCESS")


def backfill_alerts(spark: SparkSession, joined: DataFrame, base: str, chunk: int = DEFAULT_CHUNK,
                    threshold: int = A.DEFAULT_SPIKE_THRESHOLD,
                    from_event: int | None = None) -> None:
    """Run, resume or extend the alert history of ``joined`` events in ``base``.

    Ids may still have been arriving in the newest finished range, so it is
    done again with all after it. ``from_event`` redoes the history from an
    earlier event on, for events that arrived late.
    """
    chunk = int(chunk)
    finished = finished_ranges(spark, base)
    if finished:
        first = finished[-1] if from_event is None else min(finished[-1], from_event // chunk)
        joined = joined.where(F.col("event_id") >= first * chunk)
    ranges = sorted(row[0] for row in joined.select(_number(chunk)).distinct().collect())
    before = max((f for f in finished if ranges and f < ranges[0]), default=None)
    for i in range(0, len(ranges), RANGES_AT_ONCE):
        some = ranges[i:i + RANGES_AT_ONCE]
        events = joined.where((F.col("event_id") >= some[0] * chunk) & (F.col("event_id") < (some[-1] + 1) * chunk))
        _continue_history(events, _state(spark, base, before), base, some, chunk, threshold)
        before = some[-1]


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    path = f"{base}/alerts"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], AL.ALERT_SCHEMA)
    schema = T.StructType(AL.ALERT_SCHEMA.fields + [T.StructField("range", T.LongType())])
    return spark.read.schema(schema).parquet(path).drop("range")


def read_state(spark: SparkSession, base: str) -> DataFrame:
    """Per-machine state after the last finished range."""
    return _state(spark, base, max(finished_ranges(spark, base), default=None))


def chunked_alert_backfill(spark: SparkSession, root: str,
                           chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Backfill the folder's alert history range by range into the work folder."""
    base = work_dir(spark, "alert_backfill")
    joined = E.enrich(TB.telemetry(spark, root), TB.reasons(spark, root))
    backfill_alerts(spark, joined, base, chunk)
    return read_alerts(spark, base).select(*BACKFILL_COLUMNS)


def _backfill_sql() -> str:
    from linewatch.plans.alerts import EVENT_ALERTS_SQL
    return f"SELECT {', '.join(BACKFILL_COLUMNS)} FROM ({EVENT_ALERTS_SQL})"


CHUNKED_ALERT_BACKFILL_SQL = _backfill_sql()
