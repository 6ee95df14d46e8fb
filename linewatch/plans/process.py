"""Reports for process engineers: why lines stop, drift and lose time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions.oee import Widths, ratio_pct
from linewatch.functions.timecols import MICROS_PER_HOUR, utc_date, utc_hour
from linewatch.operators import events as E
from linewatch.operators import intervals as I
from linewatch.operators import oee as O
from linewatch.plans.oee import OEE_INPUT
from linewatch.session import ship_package
from linewatch.sources import tables as T

MIN_MACHINES = 2


def _seconds(micros: Column) -> Column:
    return (micros.cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")


def line_outages(spark: SparkSession, root: str, min_machines: int = MIN_MACHINES) -> DataFrame:
    """Periods in which at least ``min_machines`` machines of a line were broken down at once.

    Such periods point to a common cause: power, air or material.
    """
    stops = E.enrich(T.telemetry(spark, root), T.reasons(spark, root)).where(F.col("category") == S.UNPLANNED)
    found = I.times_together(I.covered_time(stops), min_machines)
    return found.select("line_id", F.timestamp_micros("start").alias("start_time"),
                        F.timestamp_micros("end").alias("end_time"), "machines", F.col("peak").alias("peak_machines"))


def line_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """How long each machine held back its line, per UTC day.

    The machine that has worked or been down longest without a pause is the one
    the others wait for; idle time is a pause. See ``intervals.time_in_lead``.
    """
    ship_package(spark)
    busy = E.enrich(T.telemetry(spark, root), T.reasons(spark, root)).where(F.col("category") != S.IDLE)
    slices = I.time_in_lead(I.whole_periods(I.covered_time(busy)))
    day = utc_date(F.timestamp_micros(F.col(I.SLICE) * MICROS_PER_HOUR))
    return slices.groupBy("line_id", day.alias("day"), "machine_id").agg(
        _seconds(F.sum("active")).alias("active_seconds"), _seconds(F.sum("lead")).alias("bottleneck_seconds"))


def defect_control_chart(spark: SparkSession, root: str) -> DataFrame:
    """Hourly defect rate of each machine against three-sigma limits around its own average.

    ``signal`` is decided in whole numbers, so a rate on its limit gives 'none'.
    """
    counted = T.telemetry(spark, root).where("good_units >= 0 and defect_units >= 0").select(
        "event_id", *S.KEY, "timestamp", "good_units", "defect_units").distinct()
    hours = counted.groupBy(*S.KEY, utc_hour("timestamp").alias("hour_bucket")).agg(
        F.sum(F.col("good_units").cast("long") + F.col("defect_units")).alias("produced_units"),
        F.sum("defect_units").alias("defect_units")).where("produced_units > 0")
    machine = Window.partitionBy(*S.KEY)  # a row per hour
    rows = hours.withColumns({"_made": F.sum("produced_units").over(machine),
                              "_bad": F.sum("defect_units").over(machine)})
    center = F.col("_bad") / F.col("_made")
    reach = 3 * F.sqrt(center * (1 - center) / F.col("produced_units"))
    # rate - center > reach, both sides times all denominators and squared
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    off = (exact("defect_units", "_made") - exact("_bad", "produced_units")).cast("decimal(19,0)")
    spread = (F.col("_bad").cast("decimal(13,0)") * (F.col("_made") - F.col("_bad")).cast("decimal(13,0)")
              * F.col("produced_units").cast("decimal(10,0)") * 9)
    return rows.select(
        *S.KEY, "hour_bucket", "produced_units", "defect_units",
        (F.col("defect_units") / F.col("produced_units")).alias("defect_rate"), center.alias("center"),
        (center + reach).alias("upper_limit"), F.greatest(center - reach, F.lit(0.0)).alias("lower_limit"),
        F.when(off * off <= spread, "none").when(off > 0, "high").otherwise("low").alias("signal"))


def shift_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each machine's scheduled shift time its telemetry accounts for."""
    tel = T.telemetry(spark, root)
    calendar = T.read_table(spark, root, "machine_shift_calendar").where("shift_start < shift_end") \
        .withColumns({"first": F.unix_micros("shift_start"), "last": F.unix_micros("shift_end")})
    slices = I.cut_at_slices(calendar.select("line_id", "shift_start", "first", "last")) \
        .withColumnsRenamed({"first": "_from", "last": "_to"})
    inside = F.least("last", "_to") - F.greatest("first", "_from")
    recorded = (I.covered_time(tel).join(slices, ["line_id", I.SLICE]).where(inside > 0)
                .groupBy("line_id", "shift_start", "machine_id").agg(F.sum(inside).alias("_recorded")))
    scheduled = F.col("last") - F.col("first")
    rows = (calendar.join(tel.select(*S.KEY).distinct(), "line_id")
            .join(recorded, ["line_id", "shift_start", "machine_id"], "left")
            .withColumn("_recorded", F.coalesce("_recorded", F.lit(0))))
    return rows.select(
        "line_id", "shift_start", "machine_id", "shift_end", "shift_name",
        _seconds(scheduled).alias("scheduled_seconds"), _seconds(F.col("_recorded")).alias("recorded_seconds"),
        _seconds(scheduled - F.col("_recorded")).alias("unrecorded_seconds"),
        ratio_pct("_recorded", scheduled).cast("decimal(5,2)").alias("recorded_pct"))


# Pillars of odd counts may be far beyond 100 percent.
ANY_SIZE = Widths("decimal(20,2)", "decimal(24,2)", "decimal(18,2)")


def oee_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What availability, performance and quality each added to a machine's change
    of OEE from one week to the next, in percentage points.

    The effects are the average over all orders in which the three could have
    changed one after another, so they add up to the whole change.
    """
    joined = E.joined_events(T.telemetry(spark, root), T.reasons(spark, root), OEE_INPUT)
    day = utc_date("timestamp")
    key = [*S.KEY, "week_start"]
    measures = joined.withColumn("week_start", F.date_sub(day, F.weekday(day))).groupBy(*key).agg(
        *O.unit_aggregates(), *O.state_aggregates(ANY_SIZE))
    weeks = O.score(measures, T.standards(spark, root), key, ANY_SIZE).select(
        *key, *[F.col(f"{name}_pct").cast("double").alias(name) for name in ("availability", "performance", "quality")])
    order = Window.partitionBy(*S.KEY).orderBy("week_start")  # a row per week
    pairs = weeks.withColumn("_last", F.lag(F.struct("*")).over(order)).where(
        F.date_add("_last.week_start", 7) == F.col("week_start"))
    old, new = (lambda c: F.col(f"_last.{c}")), F.col

    def effect(own: str, x: str, y: str):
        weight = 2 * old(x) * old(y) + old(x) * new(y) + new(x) * old(y) + 2 * new(x) * new(y)
        return ((new(own) - old(own)) * weight / 60_000).alias(f"{own}_effect")

    a, p, q = "availability", "performance", "quality"
    return pairs.select(*key, ((new(a) * new(p) * new(q) - old(a) * old(p) * old(q)) / 10_000).alias("oee_change"),
                        effect(a, p, q), effect(p, a, q), effect(q, a, p))


LINE_OUTAGES_SQL = """
WITH e AS (
  SELECT DISTINCT line_id, machine_id, epoch_us("timestamp") AS a,
    epoch_us("timestamp") + (cycle_time_sec * 1000000)::BIGINT AS b
  FROM machine_telemetry JOIN downtime_reasons USING (status_code)
  WHERE category = 'Unplanned Downtime' AND cycle_time_sec > 0),
t AS (SELECT DISTINCT line_id, x FROM (SELECT line_id, a AS x FROM e UNION ALL SELECT line_id, b FROM e)),
s AS (SELECT line_id, x, lead(x) OVER (PARTITION BY line_id ORDER BY x) AS y FROM t),
c AS (
  SELECT s.line_id, x, y, count(DISTINCT machine_id) AS n, list(machine_id) AS who
  FROM s JOIN e ON e.line_id = s.line_id AND a <= x AND b > x GROUP BY ALL HAVING count(DISTINCT machine_id) >= 2),
g AS (SELECT *, coalesce(lag(y) OVER w <> x, true)::INT AS opens FROM c WINDOW w AS (PARTITION BY line_id ORDER BY x)),
p AS (SELECT *, sum(opens) OVER (PARTITION BY line_id ORDER BY x) AS id FROM g)
SELECT line_id, make_timestamp(min(x)) AS start_time, make_timestamp(max(y)) AS end_time,
  len(list_distinct(flatten(list(who)))) AS machines, max(n) AS peak_machines
FROM p GROUP BY line_id, id
"""

LINE_BOTTLENECKS_SQL = """
WITH e AS (
  SELECT DISTINCT line_id, machine_id, epoch_us("timestamp") AS a,
    epoch_us("timestamp") + (cycle_time_sec * 1000000)::BIGINT AS b
  FROM machine_telemetry JOIN downtime_reasons USING (status_code) WHERE category <> 'Idle' AND cycle_time_sec > 0),
o AS (
  SELECT *, coalesce(a > max(b) OVER (PARTITION BY line_id, machine_id ORDER BY a, b
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens FROM e),
g AS (SELECT *, sum(opens) OVER (PARTITION BY line_id, machine_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS id FROM o),
p AS (SELECT line_id, machine_id, min(a) AS a, max(b) AS b FROM g GROUP BY line_id, machine_id, id),
t AS (
  SELECT line_id, a AS x FROM p UNION SELECT line_id, b FROM p
  UNION SELECT line_id, unnest(range(min(a) // 86400000000, max(b) // 86400000000 + 1)) * 86400000000
  FROM p GROUP BY line_id),
s AS (SELECT line_id, x, lead(x) OVER (PARTITION BY line_id ORDER BY x) AS y FROM t),
r AS (
  SELECT s.line_id, machine_id, x, y, row_number() OVER (PARTITION BY s.line_id, x ORDER BY b - a DESC, machine_id) AS place
  FROM s JOIN p ON p.line_id = s.line_id AND a <= x AND b >= y)
SELECT line_id, make_timestamp(x)::DATE AS day, machine_id, sum(y - x)::DECIMAL(24,6) * 0.000001 AS active_seconds,
  sum(CASE WHEN place = 1 THEN y - x ELSE 0 END)::DECIMAL(24,6) * 0.000001 AS bottleneck_seconds
FROM r GROUP BY ALL
"""

DEFECT_CONTROL_CHART_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, line_id, machine_id, "timestamp", good_units, defect_units FROM machine_telemetry
  WHERE good_units >= 0 AND defect_units >= 0),
h AS (
  SELECT line_id, machine_id, time_bucket(INTERVAL 1 hour, "timestamp") AS hour_bucket,
    sum(good_units + defect_units)::BIGINT AS n, sum(defect_units)::BIGINT AS d
  FROM e GROUP BY ALL HAVING sum(good_units + defect_units) > 0),
m AS (SELECT *, sum(n) OVER w AS total, sum(d) OVER w AS bad FROM h WINDOW w AS (PARTITION BY line_id, machine_id)),
r AS (SELECT *, bad / total AS center, 3 * sqrt(bad / total * (1 - bad / total) / n) AS reach FROM m)
SELECT line_id, machine_id, hour_bucket, n AS produced_units, d AS defect_units, d / n AS defect_rate, center,
  center + reach AS upper_limit, greatest(center - reach, 0) AS lower_limit,
  CASE WHEN (d * total - bad * n) * (d * total - bad * n) <= 9 * bad * (total - bad) * n THEN 'none'
    WHEN d * total > bad * n THEN 'high' ELSE 'low' END AS signal
FROM r
"""

SHIFT_TIME_COVERAGE_SQL = """
WITH e AS (
  SELECT DISTINCT line_id, machine_id, epoch_us("timestamp") AS a,
    epoch_us("timestamp") + (cycle_time_sec * 1000000)::BIGINT AS b FROM machine_telemetry WHERE cycle_time_sec > 0),
s AS (
  SELECT c.*, machine_id, epoch_us(shift_start) AS f, epoch_us(shift_end) AS t FROM machine_shift_calendar c
  JOIN (SELECT DISTINCT line_id, machine_id FROM machine_telemetry) USING (line_id) WHERE shift_end > shift_start),
i AS (
  SELECT s.line_id, shift_start, s.machine_id, greatest(a, f) AS a, least(b, t) AS b FROM s
  JOIN e ON e.line_id = s.line_id AND e.machine_id = s.machine_id AND a < t AND b > f),
u AS (
  SELECT *, greatest(a, coalesce(max(b) OVER (PARTITION BY line_id, shift_start, machine_id ORDER BY a, b
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)) AS fresh FROM i),
r AS (SELECT line_id, shift_start, machine_id, sum(greatest(b - fresh, 0)) AS got FROM u GROUP BY ALL)
SELECT line_id, shift_start, machine_id, shift_end, shift_name, (t - f)::DECIMAL(24,6) * 0.000001 AS scheduled_seconds,
  coalesce(got, 0)::DECIMAL(24,6) * 0.000001 AS recorded_seconds,
  (t - f - coalesce(got, 0))::DECIMAL(24,6) * 0.000001 AS unrecorded_seconds,
  (floor(coalesce(got, 0) * 20000 / (t - f) + 1)::BIGINT // 2)::DECIMAL(18,2) / 100 AS recorded_pct
FROM s LEFT JOIN r USING (line_id, shift_start, machine_id)
"""
