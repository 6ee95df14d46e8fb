"""Reports over the stored hourly OEE summary (one row per machine-hour)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions import oee as X
from linewatch.functions.sizing import small_side
from linewatch.functions.timecols import format_utc_minute, utc_date


def _newest_first():
    return [F.col("hour_bucket").desc(), F.col("line_id").asc(), F.col("machine_id").asc()]


def _means():
    return [X.exact_mean_pct("availability_pct").alias("avg_availability"),
            X.exact_mean_pct("performance_pct").alias("avg_performance"),
            X.exact_mean_pct("quality_pct").alias("avg_quality"),
            X.exact_mean_pct("oee_pct").alias("avg_oee")]


def line_benchmark(mart: DataFrame) -> DataFrame:
    """Per line: units and unweighted mean pillars, best OEE first."""
    agg = mart.groupBy("line_id").agg(
        F.sum("total_produced_units").alias("total_units"), *_means())
    return agg.orderBy(F.col("avg_oee").desc(), "line_id")


def machine_benchmark(mart: DataFrame) -> DataFrame:
    """Per machine: hours, units and unweighted mean pillars, best OEE first."""
    agg = mart.groupBy(*S.KEY).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("total_produced_units").alias("total_units"), *_means())
    return agg.orderBy(F.col("avg_oee").desc(), "line_id", "machine_id")


def daily_line_benchmark(mart: DataFrame) -> DataFrame:
    """Per line and UTC day: hours, units and unweighted mean pillars."""
    return (mart.withColumn("day", utc_date("hour_bucket"))
            .groupBy("day", "line_id")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.sum("total_produced_units").alias("total_units"), *_means()))


def hourly_report(mart: DataFrame) -> DataFrame:
    """Every stored row with a UTC 'YYYY-MM-DD HH:MM' hour, newest first."""
    return mart.orderBy(*_newest_first()).select(
        format_utc_minute("hour_bucket").alias("hour"), *S.KEY,
        F.col("total_produced_units").alias("produced"),
        F.col("total_good_units").alias("good"),
        F.col("total_defect_units").alias("defect"),
        F.col("availability_pct").alias("avail_pct"),
        F.col("performance_pct").alias("perf_pct"),
        F.col("quality_pct").alias("qual_pct"),
        "oee_pct")


def oee_trend(mart: DataFrame) -> DataFrame:
    """OEE series per machine (both key columns kept), newest first."""
    return mart.select(*S.MART_KEY, *S.MART_PCTS, "total_good_units", "total_defect_units",
                       "unplanned_downtime_sec").orderBy(*_newest_first())


def mart_overview(mart: DataFrame) -> DataFrame:
    """Produced units and the four percentages per machine-hour, newest first."""
    return mart.select(*S.MART_KEY, "total_produced_units", *S.MART_PCTS).orderBy(*_newest_first())


def machine_type_oee(mart: DataFrame, standards: DataFrame) -> DataFrame:
    """Per machine type (UNKNOWN without a standard): hours, machines, mean OEE."""
    types = standards.select("machine_id", "machine_type")
    typed = mart.join(small_side(types), "machine_id", "left").withColumn(
        "machine_type", F.coalesce("machine_type", F.lit("UNKNOWN")))
    # per machine first, then per type: distinct machines without expansion
    per_machine = typed.groupBy("machine_type", *S.KEY).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("oee_pct").alias("oee_sum"))
    total = F.sum("oee_sum").cast("decimal(22,2)")
    hours = F.sum("hours")
    return per_machine.groupBy("machine_type").agg(
        hours.alias("hours"), F.count(F.lit(1)).alias("machines"),
        F.round(F.try_divide(total, hours.cast("decimal(12,0)")), 2)
        .try_cast("decimal(5,2)").alias("avg_oee"))


def worst_oee_hours(mart: DataFrame, k: int = 10) -> DataFrame:
    """Per line the ``k`` lowest-OEE machine-hours.

    A rank filter over a window lets Spark cut each partition to its top k
    per line before the shuffle (WindowGroupLimit), so a busy line does not
    ship all its hours to one task.
    """
    w = Window.partitionBy("line_id").orderBy("oee_pct", "hour_bucket", "machine_id")
    ranked = mart.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= int(k)).select(
        "line_id", F.col("rank").cast("int"), "hour_bucket", "machine_id", "oee_pct",
        "availability_pct", "performance_pct", "quality_pct")
