"""Exact OEE arithmetic as column expressions.

Percentages are computed from exact decimals and rounded half away from
zero (Spark's ``round`` on decimals). Operand widths are chosen so the
quotient keeps 14 decimal places: for denominators below 10^9 seconds no
value near a half-cent boundary can round the wrong way, which ``double``
arithmetic or Spark's 6-place default for wide decimals would not
guarantee.

Pillars:

- availability = 100 * op / (op + unplanned); 0 when that sum is 0
- performance  = min(100 * ideal * produced / op, 100); 100 when op is 0
                 or produced is NULL (a NULL ratio is skipped by the cap)
- quality      = 100 * good / produced; 0 when produced is 0 or NULL
- oee          = a * p * q / 10000 from the *rounded* pillars
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WORK = "decimal(20,2)"


def _dec(text: str) -> Column:
    return F.lit(Decimal(text))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_pct(num, den) -> Column:
    """round(100 * num / den, 2) exactly; NULL when den is 0 or NULL."""
    n = _c(num).cast(WORK)
    d = _c(den).cast(WORK)
    return F.round(F.try_divide(n * _dec("100"), d), 2)


def availability(op, unplanned) -> Column:
    return F.coalesce(ratio_pct(op, _c(op) + _c(unplanned)), _dec("0.00"))


def performance(ideal, produced, op) -> Column:
    raw = ratio_pct(_c(ideal).cast(WORK) * _c(produced).cast("decimal(18,0)"), op)
    # LEAST skips a NULL ratio, so no operating time (or no produced count)
    # reads as full performance.
    return F.coalesce(F.least(raw, _dec("100")), _dec("100"))


def quality(good, produced) -> Column:
    return F.coalesce(ratio_pct(good, produced), _dec("0.00"))


def oee(a, p, q) -> Column:
    """round(a*p*q/10000, 2) from already rounded pillars, exact up to decimal(12,2) each.

    The product is rounded to hundreds before it is divided, since its digits
    would not all fit behind the point.
    """
    a12, p12, q12 = (_c(x).try_cast("decimal(12,2)") for x in (a, p, q))
    return F.round(a12 * p12 * q12, -2) * _dec("0.0001")


@dataclass(frozen=True)
class Widths:
    """Decimal types of summed seconds, the three pillars and OEE; what does not fit is NULL."""

    seconds: str
    pillar: str
    oee: str


# As the hourly summary stores them; and wide enough for odd counts and long periods.
STORED = Widths("decimal(10,2)", "decimal(5,2)", "decimal(5,2)")
WIDE = Widths("decimal(16,2)", "decimal(12,2)", "decimal(18,2)")


def exact_mean_pct(c) -> Column:
    """Unweighted mean of a decimal(5,2) column, rounded to 2 places.

    ``avg`` on decimals rounds its result to a few places before our final
    rounding; an exact sum divided by the count does not.
    """
    total = F.sum(_c(c)).cast("decimal(22,2)")
    n = F.count(_c(c)).cast("decimal(12,0)")
    return F.round(F.try_divide(total, n), 2).try_cast("decimal(5,2)")
