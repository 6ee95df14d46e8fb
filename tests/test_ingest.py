"""Inbox ingest against a plain-Python statement of the rules, and constraints."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from telemetry_rows import telemetry_df
from linewatch import schemas as S
from linewatch.operators import constraints as C
from linewatch.sources import tables as T

RECEIVED = dt.datetime(2024, 6, 15, 12, 0, tzinfo=dt.timezone.utc)

# Made-up gateway payloads covering each rule, valid and invalid.
PAYLOADS = [
    '{"line_id":"L1","machine_id":"M1","timestamp":"2024-06-15T12:00:01.5Z","cycle_time_sec":10.005,'
    '"good_units":2,"defect_units":0,"status_code":1}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":"7.5","status_code":"3"}',
    '{"line_id":" l1 ","machine_id":"M1  ","timestamp":"2024-06-15 08:00:00","cycle_time_sec":-2,'
    '"good_units":null,"defect_units":"4"}',
    '{"line_id":"L1","machine_id":"M1","timestamp":"2024-06-15T12:00:00+07:00","cycle_time_sec":1,'
    '"good_units":2.0,"defect_units":0,"status_code":null,"fw":"1.2","note":"x"}',
    '{"line_id":"L1","machine_id":"M1","timestamp":"2024-06-15T12:00:00","cycle_time_sec":9999.995}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":"n/a"}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":1,"good_units":0.5}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":1,"defect_units":"1.0"}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":1,"status_code":9}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":1,"status_code":"2.5"}',
    '{"line_id":"L1","machine_id":"M1","timestamp":null,"cycle_time_sec":1}',
    '{"line_id":"L1","machine_id":"M1","timestamp":"not-a-time","cycle_time_sec":1}',
    '{"line_id":"L1","machine_id":"M1","timestamp":"2024-02-30T00:00:00Z","cycle_time_sec":1}',
    '{"line_id":"L1","machine_id":"M1","timestamp":"2024-06-15T12:00:00.1234567Z","cycle_time_sec":1}',
    '{"line_id":null,"machine_id":"M1","cycle_time_sec":1}',
    '{"line_id":"LINE_000_01_EXTENSION_BAY","machine_id":"M1","cycle_time_sec":1}',
    '{"line_id":"L1","machine_id":7,"cycle_time_sec":1}',
    '{"line_id":"L1","cycle_time_sec":1}',
    '{"line_id":"L1","machine_id":"M1"}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":null}',
    '{"line_id":"L1","machine_id":"M1","timestamp":"2024-06-15T12:00',
    '{"line_id":"L1","machine_id":"M1","timestamp":"2024-06-15T12:00:00Z\\n","cycle_time_sec":1}',
    '{"line_id":"L1","machine_id":"M1","cycle_time_sec":1,"good_units":"4\\n"}',
    '[1, 2, 3]',
    '"just text"',
    '{"line_id":"","machine_id":"M1","cycle_time_sec":true}',
]


# Made-up gateway messages.
MESSAGE = '{{"line_id":"L1","machine_id":"M1","cycle_time_sec":{c},"status_code":1}}'


def test_telemetry_constraints(spark, reasons):
    tel = telemetry_df(spark, [
        (1, None, "M", "2024-01-01 08:00:00", "1.00", 1, 0, 1),
        (2, "L", "M" * 21, "2024-01-01 08:00:00", "1.00", 1, 0, 1),
        (3, "L", "M", "2024-01-01 08:00:00", "1.00", 1, 0, 9),
        (4, "L", "M", "2024-01-01 08:00:00", "1.00", 1, 0, 1),
        (4, "L", "M", "2024-01-01 08:00:00", "1.00", 1, 0, 1),
        (5, "L", "M", "2024-01-01 08:00:00", "-3.00", None, None, None),
    ])
    got = sorted((r.event_id, r.rule, r.rows) for r in C.telemetry_violations(tel, reasons).collect())
    assert got == [(1, "line_id", 1), (2, "machine_id", 1), (3, "status_code", 1),
                   (4, "duplicate_event_id", 2)]


def test_summary_constraints(spark):
    from decimal import Decimal
    base = (dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc), "L", "M", 1, 1, 0, 1,
            Decimal("1.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
            Decimal("100.00"), Decimal("100.00"), Decimal("100.00"), Decimal("100.00"), None)
    other = (base[0], "L", "N" * 51) + base[3:]
    nulls = (base[0], "L", "P", 1, None) + base[5:]
    mart = spark.createDataFrame([base, base, other, nulls], S.SUMMARY)
    got = sorted((r.machine_id[:1], r.rule, r.rows) for r in C.summary_violations(mart).collect())
    assert got == [("M", "duplicate_key", 2), ("N", "id_length", 1), ("P", "null_measure", 1)]
