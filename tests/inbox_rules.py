"""A plain-Python statement of the inbox rules, used to check the Spark ingest.

It handles one message at a time with ``json`` and ``decimal``, so it shares
no code with the Spark expressions it checks.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?"
                  r"(Z|[+-]\d{2}:\d{2})?\Z")
MISSING = object()


def _parse_time(s):
    if not isinstance(s, str):
        return None
    m = _ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    if zone in (None, "Z"):
        tz = dt.timezone.utc
    else:
        sign = 1 if zone[0] == "+" else -1
        tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
    try:
        t = dt.datetime(y, mo, d, h, mi, sec, micros, tzinfo=tz)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc)


def _number(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return Decimal(str(x))
    if isinstance(x, str):
        try:
            return Decimal(x.strip())
        except InvalidOperation:
            return None
    return None


def _whole(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, str):
        if not re.fullmatch(r"[+-]?\d+", x.strip(" ")):
            return None
        v = int(x.strip())
    elif isinstance(x, (int, float)):
        d = Decimal(str(x))
        if d != d.to_integral_value():
            return None
        v = int(d)
    else:
        return None
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def check(payload: str, received_at: dt.datetime, known_codes: set[int]):
    """(field, row): the first failing field, or None with the parsed values."""
    try:
        d = json.loads(payload)
    except ValueError:
        return "payload", None
    if not isinstance(d, dict):
        return "payload", None
    row = {}
    for k in ("line_id", "machine_id"):
        v = d.get(k)
        if not isinstance(v, str) or len(v) > 20:
            return k, None
        row[k] = v
    t = d.get("timestamp", MISSING)
    if t is MISSING:
        row["timestamp"] = received_at
    else:
        row["timestamp"] = _parse_time(t)
        if row["timestamp"] is None:
            return "timestamp", None
    c = _number(d.get("cycle_time_sec"))
    if c is None or not c.is_finite():
        return "cycle_time_sec", None
    c = c.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(c) >= 10000:
        return "cycle_time_sec", None
    row["cycle_time_sec"] = c
    for k in ("good_units", "defect_units"):
        v = d.get(k, MISSING)
        if v is MISSING:
            row[k] = 0
        elif v is None:
            row[k] = None
        else:
            w = _whole(v)
            if w is None:
                return k, None
            row[k] = w
    s = d.get("status_code")
    if s is None:
        row["status_code"] = None
    else:
        w = _whole(s)
        if w is None or w not in known_codes:
            return "status_code", None
        row["status_code"] = w
    return None, row
