"""Alert rules for joined telemetry events.

Rules are tried in order and the first match wins:

1. cycle time missing, zero or negative -> DATA_QUALITY_ERROR (ERROR), streak kept
2. category 'Unplanned Downtime'        -> CRITICAL_BREAKDOWN (WARNING), streak kept
3. defect_units missing                  -> DATA_QUALITY_ERROR (ERROR), streak kept
4. defect_units > 0                      -> streak + 1; QUALITY_SPIKE (ERROR) when the
                                            new streak reaches the threshold, else
                                            DEFECT_DETECTED (WARNING)
5. anything else (idle, planned, good)   -> HEALTHY (INFO), streak reset to 0

The streak counts defect *events*, not units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linewatch import schemas as S

DEFAULT_SPIKE_THRESHOLD = 2

GATED, BREAKDOWN, MISSING_DEFECTS, DEFECT, HEALTHY = 1, 2, 3, 4, 5

DATA_QUALITY_ERROR = "DATA_QUALITY_ERROR"
CRITICAL_BREAKDOWN = "CRITICAL_BREAKDOWN"
QUALITY_SPIKE = "QUALITY_SPIKE"
DEFECT_DETECTED = "DEFECT_DETECTED"
HEALTHY_TYPE = "HEALTHY"
ALERT_TYPES = [DATA_QUALITY_ERROR, CRITICAL_BREAKDOWN, QUALITY_SPIKE, DEFECT_DETECTED,
               HEALTHY_TYPE]


def rule() -> Column:
    """The number of the first matching rule for a joined event."""
    cycle = F.col("cycle_time_sec")
    defect = F.col("defect_units")
    return (F.when(cycle.isNull() | (cycle <= 0), GATED)
            .when(F.col("category") == S.UNPLANNED, BREAKDOWN)
            .when(defect.isNull(), MISSING_DEFECTS)
            .when(defect > 0, DEFECT)
            .otherwise(HEALTHY))


def increments(rule_col: str = "_rule") -> Column:
    return F.col(rule_col) == DEFECT


def resets(rule_col: str = "_rule") -> Column:
    return F.col(rule_col) == HEALTHY


def alert_type(rule_col: str = "_rule", streak_col: str = "streak",
               threshold: int = DEFAULT_SPIKE_THRESHOLD) -> Column:
    r = F.col(rule_col)
    return (F.when(r.isin(GATED, MISSING_DEFECTS), DATA_QUALITY_ERROR)
            .when(r == BREAKDOWN, CRITICAL_BREAKDOWN)
            .when((r == DEFECT) & (F.col(streak_col) >= threshold), QUALITY_SPIKE)
            .when(r == DEFECT, DEFECT_DETECTED)
            .otherwise(HEALTHY_TYPE))


def severity(type_col: str = "alert_type") -> Column:
    t = F.col(type_col)
    return (F.when(t.isin(DATA_QUALITY_ERROR, QUALITY_SPIKE), "ERROR")
            .when(t.isin(CRITICAL_BREAKDOWN, DEFECT_DETECTED), "WARNING")
            .otherwise("INFO"))


def _s(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def message(type_col: str = "alert_type", streak_col: str = "streak") -> Column:
    """A one-line description naming the machine and the alert."""
    t = F.col(type_col)
    machine = F.concat(_s("line_id"), F.lit(" | "), _s("machine_id"))
    return (
        F.when(t == DATA_QUALITY_ERROR, F.concat(
            F.lit("Invalid reading at event "), _s("event_id"), F.lit(" on "), machine,
            F.lit(": cycle "), _s("cycle_time_sec"), F.lit("s, defects "), _s("defect_units")))
        .when(t == CRITICAL_BREAKDOWN, F.concat(
            F.lit("Breakdown on "), machine, F.lit(": "), _s("status_name"),
            F.lit(" (status "), _s("status_code"), F.lit("), lost "),
            _s("cycle_time_sec"), F.lit("s")))
        .when(t == QUALITY_SPIKE, F.concat(
            F.lit("Quality spike on "), machine, F.lit(": "), _s(streak_col),
            F.lit(" consecutive defect events, latest "), _s("defect_units"),
            F.lit(" defect units")))
        .when(t == DEFECT_DETECTED, F.concat(
            F.lit("Defect on "), machine, F.lit(": "), _s("defect_units"),
            F.lit(" defect units, "), _s("good_units"), F.lit(" good units")))
        .otherwise(F.concat(
            F.lit("Healthy "), machine, F.lit(": "), _s("good_units"),
            F.lit(" good units in "), _s("cycle_time_sec"), F.lit("s"))))


def health() -> Column:
    """Machine health colour from its latest joined event."""
    return (F.when(F.col("category") == S.UNPLANNED, "red")
            .when(F.col("defect_units") > 0, "orange")
            .otherwise("green"))


def health_delta() -> Column:
    """'-n Defect' when the event has defects, else '+n Good'; NULL if n is NULL."""
    return F.when(F.col("defect_units") > 0,
                  F.concat(F.lit("-"), F.col("defect_units").cast("string"), F.lit(" Defect"))) \
            .otherwise(F.concat(F.lit("+"), F.col("good_units").cast("string"), F.lit(" Good")))
