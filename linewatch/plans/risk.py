"""Breakdown risk: which machines are likely to break down in the next hour.

Features are built per machine-hour from joined telemetry (event mix, units,
defects, cycle time, and the same measures of the previous hour), aggregated once;
a machine has one row per hour, so windows over them stay small. The label says whether
the machine's *next* hour holds an unplanned-downtime event; hours whose
next hour has no telemetry have no label. A logistic regression (Spark ML)
is trained on the earlier hours, evaluated on the later ones (area under
ROC on held-out hours), and then scores each machine's latest hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewatch import schemas as S
from linewatch.functions.timecols import MICROS_PER_HOUR
from linewatch.operators import events as E
from linewatch.operators.oee import with_hour
from linewatch.sources import tables as T

BASE_FEATURES = ["events", "breakdowns", "planned", "idle", "defect_events", "good",
                 "defect", "cycle_sec", "gated"]
FEATURES = BASE_FEATURES + [f"prev_{c}" for c in BASE_FEATURES]
TRAIN_SHARE = 0.8
# Machines without events for this long before the newest hour are not scored.
ACTIVE_HOURS = 24


@dataclass
class RiskModel:
    model: PipelineModel
    test_auc: float
    cutoff_hour: object


def hourly_features(joined: DataFrame) -> DataFrame:
    """One row per machine-hour with this and the previous hour's measures and
    the next-hour breakdown label (NULL when the next hour has no events)."""
    cat = F.col("category")
    per_hour = with_hour(joined).groupBy(*S.MART_KEY).agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count(F.when(cat == S.UNPLANNED, 1)).cast("double").alias("breakdowns"),
        F.count(F.when(cat == S.PLANNED, 1)).cast("double").alias("planned"),
        F.count(F.when(cat == S.IDLE, 1)).cast("double").alias("idle"),
        F.count(F.when(F.col("defect_units") > 0, 1)).cast("double").alias("defect_events"),
        F.coalesce(F.sum("good_units"), F.lit(0)).cast("double").alias("good"),
        F.coalesce(F.sum("defect_units"), F.lit(0)).cast("double").alias("defect"),
        F.sum("cycle_time_sec").cast("double").alias("cycle_sec"),
        F.count(F.when(F.col("cycle_time_sec") <= 0, 1)).cast("double").alias("gated"))
    w = Window.partitionBy(*S.KEY).orderBy("hour_bucket")
    hour = F.unix_micros("hour_bucket")
    after_last = hour - F.lag(hour).over(w) == MICROS_PER_HOUR
    before_next = F.lead(hour).over(w) - hour == MICROS_PER_HOUR
    return per_hour.select(
        "*", *[F.coalesce(F.when(after_last, F.lag(c).over(w)), F.lit(0.0)).alias(f"prev_{c}")
               for c in BASE_FEATURES],
        F.when(before_next, (F.lead("breakdowns").over(w) > 0).cast("double")).alias("label"))


RISKS = ("line_id string, machine_id string, scored_hour timestamp, breakdown_risk double, "
         "likely_breakdown boolean, model_test_auc double")


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train(features: DataFrame) -> RiskModel | None:
    """Fit on the earlier hours, measure AUC on the later ones; None if no hour has a next one."""
    labelled = features.where(F.col("label").isNotNull())
    cutoff = labelled.select(F.unix_micros("hour_bucket").alias("us")).agg(
        F.percentile_approx("us", TRAIN_SHARE)).first()[0]
    if cutoff is None:
        return None
    is_train = F.unix_micros("hour_bucket") <= F.lit(cutoff)
    model = _pipeline().fit(labelled.where(is_train))
    test = model.transform(labelled.where(~is_train))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(test)
    return RiskModel(model, float(auc), cutoff)


def score_latest(model: RiskModel, features: DataFrame) -> DataFrame:
    """The latest hour of each machine that still reports, with its breakdown probability."""
    newest = features.agg(F.max(F.unix_micros("hour_bucket"))).first()[0] or 0
    features = features.where(
        F.unix_micros("hour_bucket") > newest - ACTIVE_HOURS * MICROS_PER_HOUR)
    w = Window.partitionBy(*S.KEY).orderBy(F.col("hour_bucket").desc())
    latest = features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    scored = model.model.transform(latest)
    p = vector_to_array("probability")[1]
    return scored.select(*S.KEY, F.col("hour_bucket").alias("scored_hour"),
                         p.alias("breakdown_risk"), (p >= 0.5).alias("likely_breakdown"),
                         F.lit(model.test_auc).alias("model_test_auc"))


def breakdown_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the folder's telemetry history and score every machine's latest hour.

    There are no rows while no machine has reported in two hours running.
    """
    joined = E.joined_events(T.telemetry(spark, root), T.reasons(spark, root),
                             ["event_id", "line_id", "machine_id", "timestamp",
                              "cycle_time_sec", "good_units", "defect_units", "status_code"])
    feats = hourly_features(joined).persist()
    model = train(feats)
    return score_latest(model, feats) if model else spark.createDataFrame([], RISKS)
