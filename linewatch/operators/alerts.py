"""Alert history: classification with defect streaks, and what derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewatch import schemas as S
from linewatch.functions import alerts as A
from linewatch.functions.timecols import utc_hour
from linewatch.operators import events as E
from linewatch.operators import scans
from linewatch.session import materialize

ALERT_COLUMNS = ["event_id", "line_id", "machine_id", "timestamp", "status_name", "category",
                 "alert_type", "severity", "streak", "message"]
ALERT_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("line_id", T.StringType()),
     T.StructField("machine_id", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ["status_name", "category", "alert_type",
                                                   "severity"]]
    + [T.StructField("streak", T.LongType()), T.StructField("message", T.StringType())])


def with_streaks(joined: DataFrame, range_width: int = scans.DEFAULT_RANGE_WIDTH,
                 columns: list[str] | None = None, start: DataFrame | None = None,
                 last_reset: bool = True) -> DataFrame:
    """Add ``_rule`` and ``streak`` (the counter after each event) to joined events.

    ``columns`` names the event columns to keep (default all): the scan writes them.
    ``start`` has each machine's streak before these events (see ``continue_streaks``).
    ``last_reset`` adds ``_last_reset``, which tells episodes of defects apart.
    """
    ruled = joined.select(*(columns or joined.columns), A.rule().alias("_rule"))
    return scans.reset_counter(ruled, A.increments(), A.resets(), "streak",
                               range_width=range_width, start=start,
                               reset_id_out="_last_reset" if last_reset else None)


def continue_streaks(joined: DataFrame, start: DataFrame) -> DataFrame:
    """Add ``_rule`` and ``streak`` to one bounded range of joined events.

    ``start`` has each machine's streak before the range (line_id, machine_id,
    ``start``); others begin at 0. Copies count once. One window per machine,
    so the range's width bounds what a task sees.
    """
    w = Window.partitionBy(*S.KEY).orderBy("event_id").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum(A.increments().cast("long")).over(w)
    counted = joined.distinct().withColumn("_rule", A.rule()).withColumn("_n", n)
    at_reset = F.max(F.when(A.resets(), F.col("_n"))).over(w)
    streak = F.col("_n") - F.coalesce("_reset", -F.coalesce("start", F.lit(0)))
    return (counted.withColumn("_reset", at_reset).join(start, S.KEY, "left")
            .withColumn("streak", streak.cast("long")).drop("_n", "_reset", "start"))


def classify(streaked: DataFrame, threshold: int = A.DEFAULT_SPIKE_THRESHOLD) -> DataFrame:
    """Add alert_type, severity and message to events carrying ``_rule`` and ``streak``."""
    typed = streaked.withColumn("alert_type", A.alert_type(threshold=threshold))
    return typed.withColumn("severity", A.severity()).withColumn("message", A.message())


def status_names(joined: DataFrame) -> DataFrame:
    """The statuses of joined events with their names, for a look-up after a scan without them."""
    return materialize(joined.select("status_code", "status_name", "category").distinct())


def event_alerts(joined: DataFrame, threshold: int = A.DEFAULT_SPIKE_THRESHOLD,
                 range_width: int = scans.DEFAULT_RANGE_WIDTH, start: DataFrame | None = None) -> DataFrame:
    """Every joined event classified, with its machine's streak and a message.

    The scan holds many events in memory, so it works on them without the names
    of their status. ``start``: see ``with_streaks``.
    """
    streaked = with_streaks(joined, range_width, S.TELEMETRY_COLUMNS, start, last_reset=False)
    return classify(E.enrich(streaked, status_names(joined)), threshold).select(*ALERT_COLUMNS)


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Per machine and alert type: how many alerts occurred."""
    return alerts.groupBy(*S.KEY, "alert_type").agg(F.count(F.lit(1)).alias("alerts"))


def hourly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per line, UTC hour and type, and the machines raising them
    (counted per machine first, then per line: no distinct expansion)."""
    per_machine = (alerts.withColumn("hour_bucket", utc_hour("timestamp"))
                   .groupBy("hour_bucket", "line_id", "alert_type", "machine_id")
                   .agg(F.count(F.lit(1)).alias("alerts")))
    return per_machine.groupBy("hour_bucket", "line_id", "alert_type").agg(
        F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("machines"))


def longest_streaks(streaked: DataFrame) -> DataFrame:
    """Per machine: the largest streak, the first event reaching it, and events.

    ``max`` of (streak, -event_id) picks the highest streak and, among
    equal ones, the smallest event id, in one partially aggregated pass.
    """
    best = F.max(F.struct(F.col("streak"), (-F.col("event_id")).alias("neg_id")))
    agg = streaked.groupBy(*S.KEY).agg(best.alias("_best"), F.count(F.lit(1)).alias("events"))
    longest = F.col("_best.streak")
    return agg.select(
        *S.KEY, longest.cast("long").alias("longest"),
        F.when(longest > 0, -F.col("_best.neg_id")).cast("long").alias("peak_event_id"),
        "events")


def spike_episodes(streaked: DataFrame,
                   threshold: int = A.DEFAULT_SPIKE_THRESHOLD) -> DataFrame:
    """Maximal runs of events with streak >= 1 that peak at ``threshold`` or more.

    Only a reset returns the streak to 0 once it is positive, so the events
    of one episode are exactly the streak >= 1 events after one reset (or
    before the first): the reset's event id, carried by the streak scan,
    names the episode and no second scan is needed.
    """
    inside = streaked.where(F.col("streak") >= 1)
    episodes = inside.groupBy(*S.KEY, F.coalesce("_last_reset", F.lit(-1)).alias("_ep")).agg(
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        F.count(F.lit(1)).alias("events"),
        F.max("streak").alias("peak_streak"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"))
    return episodes.where(F.col("peak_streak") >= threshold).select(
        *S.KEY, "first_event_id", "last_event_id", "events",
        F.col("peak_streak").cast("long").alias("peak_streak"), "start_time", "end_time")


def downtime_runs(joined: DataFrame, range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Collapse consecutive joined events of one non-running status per machine."""
    return collapse_runs(tag_runs(joined, range_width), status_names(joined))


def tag_runs(joined: DataFrame, range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Distinct joined events, each with ``_run``: the first event_id of its run.

    A run starts where the status differs from the machine's previous joined
    event and is named by its first event_id. One range-split scan: inside a
    (machine, event-id range) window, ``lag`` finds the starts of all but the
    range's first event and a running max names their runs; a per-range
    summary (first and last status, latest start) is carried across ranges
    to decide the first event and to name runs that began in earlier ranges.
    """
    ev = joined.select(*S.KEY, "event_id", "timestamp", "cycle_time_sec", "status_code")
    ranged = scans.with_range(ev, range_width)
    w = Window.partitionBy(*S.KEY, scans.RANGE).orderBy("event_id")
    prev = F.lag("status_code").over(w)
    inner_start = F.when(prev.isNotNull() & ~prev.eqNullSafe(F.col("status_code")),
                         F.col("event_id"))
    local = materialize(ranged.withColumn("_inner_run", F.max(inner_start).over(
        w.rowsBetween(Window.unboundedPreceding, 0))))
    # Plain numbers, not structs: Spark sorts all events to aggregate a struct.
    per_range = local.groupBy(*S.KEY, scans.RANGE).agg(
        F.min("event_id").alias("_first_id"),
        F.min_by("status_code", "event_id").alias("_first_status"),
        F.max_by("status_code", "event_id").alias("_last_status"),
        F.max("_inner_run").alias("_inner_max"))
    by_range = Window.partitionBy(*S.KEY).orderBy(scans.RANGE)
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    summary = per_range.withColumn("_prev_status", F.lag("_last_status").over(by_range))
    first_starts = ~F.col("_prev_status").eqNullSafe(F.col("_first_status"))
    summary = summary.withColumn(
        "_range_max_start", F.greatest("_inner_max", F.when(first_starts, F.col("_first_id"))))
    carry = summary.select(
        *S.KEY, scans.RANGE, first_starts.alias("_first_starts"), "_first_id",
        F.max("_range_max_start").over(before).alias("_carry_run"))
    tagged = local.join(carry, [*S.KEY, scans.RANGE], "left")
    run = F.coalesce(F.col("_inner_run"),
                     F.when(F.col("_first_starts"), F.col("_first_id")),
                     F.col("_carry_run"))
    return tagged.withColumn("_run", run).select(*ev.columns, "_run")


def collapse_runs(tagged: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per run of a non-running status, from ``tag_runs`` output and the names of statuses."""
    stops = tagged.where(F.col("status_code") != S.RUNNING_CODE)
    runs = stops.groupBy(*S.KEY, "_run").agg(
        F.first("status_code").alias("status_code"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        F.count(F.lit(1)).alias("events"),
        F.sum("cycle_time_sec").cast("decimal(18,2)").alias("lost_seconds"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"))
    return E.enrich(runs, statuses).select(
        *S.KEY, "status_code", "status_name", "category", "first_event_id", "last_event_id", "events",
        "lost_seconds", "start_time", "end_time")
