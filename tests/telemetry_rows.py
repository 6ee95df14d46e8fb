"""Small telemetry, status and standards rows that the tests build their tables from."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from linewatch import schemas as S


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def telemetry_df(spark, rows):
    """Telemetry from (event_id, line, machine, time text, cycle, good, defect, status)."""
    data = [(e, line, m, ts(t), None if c is None else Decimal(c), g, d, s)
            for e, line, m, t, c, g, d, s in rows]
    return spark.createDataFrame(data, S.TELEMETRY)


# The status dimension and engineering standards of the small worked examples.
REASON_ROWS = [(1, "Running Normal", "Production"),
               (2, "Tool Change", "Planned Maintenance"),
               (3, "Mechanical Jam", "Unplanned Downtime"),
               (4, "Sensor Fault", "Unplanned Downtime"),
               (5, "No Material", "Idle")]
STANDARD_ROWS = [("CNC_A", "CNC", Decimal("12.00")),
                 ("CNC_B", "CNC", Decimal("15.00")),
                 ("ROBOT_ARM", "ROBOT_ARM", Decimal("8.00"))]


def write_tables(spark, root: str, tables: dict) -> str:
    """Write DataFrames as <root>/<name>.parquet, the layout the jobs read."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
