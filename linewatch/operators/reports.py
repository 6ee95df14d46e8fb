"""Telemetry reports: defects, losses, activity, coverage and quantiles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions import oee as X
from linewatch.functions.sizing import small_side
from linewatch.functions.timecols import MICROS_PER_HOUR, micros_between, utc_hour
from linewatch.operators import scans

QUANTILE_ACCURACY = 10_000
"""percentile_approx accuracy: rank error at most n / accuracy (1e-4 n)."""


def _units():
    return [F.sum(F.col("good_units").cast("long")).alias("good"),
            F.sum(F.col("defect_units").cast("long")).alias("defect")]


def line_defect_rate(events: DataFrame) -> DataFrame:
    """Per line: cycles, unit totals and 100 * defects / produced (both counts known)."""
    good = F.col("good_units").cast("long")
    defect = F.col("defect_units").cast("long")
    agg = events.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("total_cycles"),
        F.sum(good).alias("total_good_units"),
        F.sum(defect).alias("total_defect_units"),
        F.sum(good + defect).alias("_produced"))
    rate = X.ratio_pct("total_defect_units", "_produced").try_cast("decimal(12,2)")
    return agg.select("line_id", "total_cycles", "total_good_units", "total_defect_units",
                      rate.alias("defect_rate_pct"))


def machine_counts(events: DataFrame) -> DataFrame:
    """Per machine: events and good/defect unit sums (NULL when all are NULL)."""
    return events.groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("event_count"), *_units())


def downtime_losses(joined: DataFrame) -> DataFrame:
    """Incidents and exact lost seconds per machine and non-running status, worst first."""
    stops = joined.where(F.col("status_code") != S.RUNNING_CODE)
    agg = stops.groupBy(*S.KEY, "status_name", "category").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.sum("cycle_time_sec").cast("decimal(16,2)").alias("total_lost_time_seconds"))
    return agg.orderBy(F.col("total_lost_time_seconds").desc(), "line_id", "machine_id",
                       "status_name")


def line_hourly_output(joined: DataFrame) -> DataFrame:
    """Cycles, machines and units per line and UTC hour.

    Aggregated per machine first and then per line, so counting distinct
    machines needs no row-duplicating expansion and both steps combine
    map-side before their shuffles.
    """
    per_machine = (joined.withColumn("hour_bucket", utc_hour("timestamp"))
                   .groupBy("hour_bucket", "line_id", "machine_id")
                   .agg(F.count(F.lit(1)).alias("cycles"), *_units()))
    return per_machine.groupBy("hour_bucket", "line_id").agg(
        F.sum("cycles").alias("cycles"), F.count(F.lit(1)).alias("machines"),
        F.sum("good").alias("good"), F.sum("defect").alias("defect"))


def machine_activity(events: DataFrame) -> DataFrame:
    """Per machine: event count, first/last event id and first/last device time."""
    return events.groupBy(*S.KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def silent_hours(tel: DataFrame) -> DataFrame:
    """Hours between a machine's first and last reported hour with no event.

    Works on the (machine, hour) set, which copies do not change: the
    expected hours are generated per machine and the reported ones removed
    with an anti join on the full key.
    """
    hours = tel.select(*S.KEY, utc_hour("timestamp").alias("hour_bucket")).distinct()
    span = hours.groupBy(*S.KEY).agg(F.min("hour_bucket").alias("_lo"),
                                     F.max("hour_bucket").alias("_hi"))
    expected = span.select(*S.KEY, F.explode(F.sequence(
        "_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_bucket"))
    return expected.join(hours, [*S.KEY, "hour_bucket"], "left_anti")


def late_arrivals(tel: DataFrame, threshold_us: int = MICROS_PER_HOUR,
                  range_width: int = scans.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Events whose time lies more than ``threshold_us`` behind the latest
    time their machine reported under a smaller event id."""
    ev = tel.select("event_id", *S.KEY, "timestamp")
    prior = scans.max_before(ev, "timestamp", "_seen", range_width=range_width)
    lateness = micros_between("_seen", "timestamp")
    return (prior.withColumn("lateness_us", lateness)
            .where(F.col("lateness_us") > F.lit(int(threshold_us)))
            .select("event_id", *S.KEY, "timestamp", "lateness_us"))


def missing_standards(events: DataFrame, standards: DataFrame) -> DataFrame:
    """Machine ids with no standard row, or a row with a NULL ideal time.

    ``events`` may hold verbatim copies: the standards are joined (broadcast)
    and the covered machines dropped first, so only the events of machines
    without a usable standard reach the dedupe shuffle.
    """
    std = standards.select("machine_id", F.lit(True).alias("_has_row"),
                           F.col("ideal_cycle_time_sec").isNotNull().alias("_has_value"))
    tagged = events.select("event_id", "machine_id", "line_id").join(
        small_side(std), "machine_id", "left")
    missing = tagged.where(~F.coalesce("_has_value", F.lit(False))).distinct()
    per_line = missing.groupBy("machine_id", "line_id").agg(
        F.max("_has_row").alias("_has_row"), F.count(F.lit(1)).alias("events"))
    return per_line.groupBy("machine_id").agg(
        F.when(F.max("_has_row").isNull(), "no_row").otherwise("null_value").alias("reason"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("lines"))


def unjoined_events(events: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per machine, events whose status is NULL or not a known code.

    ``events`` (with event_id) may hold verbatim copies: the known codes are
    joined (broadcast) and dropped first, so only the rare unjoined events
    reach the dedupe shuffle.
    """
    known = reasons.select("status_code", F.lit(True).alias("_known"))
    tagged = events.join(small_side(known), "status_code", "left")
    lost = tagged.where(F.col("_known").isNull()).drop("_known").distinct()
    return lost.groupBy(*S.KEY).agg(
        F.count(F.when(F.col("status_code").isNull(), 1)).alias("null_status"),
        F.count(F.when(F.col("status_code").isNotNull(), 1)).alias("unknown_status"),
        *_units())


def cycle_time_quantiles(events: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of positive running cycle times per machine.

    ``percentile_approx`` merges per-partition sketches, so a busy machine
    is summarised map-side; its rank error is at most n / 10,000.
    """
    vals = events.where((F.col("status_code") == S.RUNNING_CODE) & (F.col("cycle_time_sec") > 0))
    q = F.percentile_approx("cycle_time_sec", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = vals.groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select(*S.KEY, "events",
                      *[F.col("_q")[i].cast("decimal(6,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def downtime_duration_quantiles(joined: DataFrame) -> DataFrame:
    """Approximate p50/p90 of positive stop durations per non-running status."""
    vals = joined.where((F.col("status_code") != S.RUNNING_CODE) & (F.col("cycle_time_sec") > 0))
    q = F.percentile_approx("cycle_time_sec", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = vals.groupBy("status_code", "status_name", "category").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select("status_code", "status_name", "category", "events",
                      F.col("_q")[0].cast("decimal(6,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(6,2)").alias("p90"))


def stop_frequency(tagged: DataFrame, runs: DataFrame) -> DataFrame:
    """Per machine: operating time, unplanned stops, MTBF and MTTR.

    ``tagged`` holds the distinct joined events (as tagged with their runs)
    and ``runs`` the downtime runs collapsed from them, so both aggregates
    read the same deduplicated rows. A stop is one downtime run
    (consecutive events of one non-running status). MTBF is operating
    seconds per unplanned stop and MTTR the lost seconds per unplanned stop,
    both exact and rounded to 2 places; NULL without unplanned stops.
    """
    per_machine = tagged.groupBy(*S.KEY).agg(F.sum(F.when(
        F.col("status_code") == S.RUNNING_CODE, F.col("cycle_time_sec"))).alias("operating_sec"))
    unplanned = runs.where(F.col("category") == S.UNPLANNED).groupBy(*S.KEY).agg(
        F.count(F.lit(1)).alias("unplanned_stops"),
        F.sum("lost_seconds").alias("unplanned_lost_sec"))
    out = per_machine.join(unplanned, S.KEY, "left")
    stops = F.coalesce(F.col("unplanned_stops"), F.lit(0).cast("long"))

    def per_stop(c: str):
        return F.round(F.try_divide(F.col(c).cast("decimal(20,2)"),
                                    F.col("unplanned_stops").cast("decimal(20,0)")), 2)
    return out.select(
        *S.KEY,
        F.coalesce(F.col("operating_sec"), F.lit(0)).cast("decimal(18,2)").alias("operating_sec"),
        stops.alias("unplanned_stops"),
        F.coalesce(F.col("unplanned_lost_sec"), F.lit(0)).cast("decimal(18,2)")
        .alias("unplanned_lost_sec"),
        per_stop("operating_sec").cast("decimal(18,2)").alias("mtbf_sec"),
        per_stop("unplanned_lost_sec").cast("decimal(18,2)").alias("mttr_sec"))


def standards_drift(events: DataFrame, standards: DataFrame,
                    tolerance_pct: float = 10.0) -> DataFrame:
    """Per machine_id: observed median running seconds per unit against its standard.

    Per-unit time is cycle_time_sec / (good + defect units) of distinct
    running events with a positive cycle and at least one unit. The median
    is approximate (``percentile_approx``, map-side sketches); drift_pct is
    100 * (median - ideal) / ideal and ``drifted`` flags |drift| above the
    tolerance, so stale engineering standards can be reviewed.
    """
    units = F.col("good_units").cast("long") + F.col("defect_units").cast("long")
    per_unit = (F.col("cycle_time_sec") / units).cast("decimal(12,4)")
    vals = events.where((F.col("status_code") == S.RUNNING_CODE)
                        & (F.col("cycle_time_sec") > 0) & (units > 0))
    med = vals.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(per_unit, 0.5, QUANTILE_ACCURACY).alias("median_sec_per_unit"))
    std = standards.select("machine_id", "ideal_cycle_time_sec").where(
        F.col("ideal_cycle_time_sec").isNotNull())
    out = med.join(small_side(std), "machine_id", "left")
    ideal = F.coalesce(F.col("ideal_cycle_time_sec"), F.lit(Decimal(S.DEFAULT_IDEAL_SEC)))
    # exact: decimal(12,4) median against a decimal(6,2) ideal, rounded once
    drift = F.round(F.try_divide(
        (F.col("median_sec_per_unit") - ideal) * F.lit(Decimal("100")), ideal), 2)
    return out.select(
        "machine_id", "events", "median_sec_per_unit",
        ideal.cast("decimal(6,2)").alias("ideal_cycle_time_sec"),
        F.col("ideal_cycle_time_sec").isNotNull().alias("has_standard"),
        drift.try_cast("decimal(12,2)").alias("drift_pct"),
        (F.abs(drift) > F.lit(tolerance_pct)).alias("drifted"))
