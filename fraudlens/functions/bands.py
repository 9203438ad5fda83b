"""Value bands and tiers, kept as data and compiled to ``CASE WHEN`` chains.

Each band is an ordered list of (comparison, bound, label) and a default label. The first
condition that holds wins; a NULL input satisfies no condition and takes the default, so NULL
always lands in the last band. The labels are output values and must stay exactly as written.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[list[tuple[str, object, str]], str]

# Amount bands: amount below 1,000 / 10,000 / 50,000 / 100,000, else the top band.
AMOUNT_BUCKET: Band = (
    [("<", 1000, "1. < 1K"), ("<", 10000, "2. 1K - 10K"), ("<", 50000, "3. 10K - 50K"), ("<", 100000, "4. 50K - 100K")],
    "5. > 100K",
)

# 30-day decline-rate bands: exactly 0, below 0.10 / 0.25 / 0.50, else the top band.
DECLINE_BAND: Band = (
    [("=", Decimal("0"), "1. 0%"), ("<", Decimal("0.10"), "2. < 10%"), ("<", Decimal("0.25"), "3. 10-25%"),
     ("<", Decimal("0.50"), "4. 25-50%")],
    "5. >= 50%",
)

# IP risk score bands in steps of 0.20.
IP_RISK_BAND: Band = (
    [("<", Decimal("0.20"), "1. 0.00-0.20 (Low)"), ("<", Decimal("0.40"), "2. 0.20-0.40 (Medium-Low)"),
     ("<", Decimal("0.60"), "3. 0.40-0.60 (Medium)"), ("<", Decimal("0.80"), "4. 0.60-0.80 (Medium-High)")],
    "5. 0.80-1.00 (High)",
)

# Card activation age bands, in days: a week, four weeks, three months, a year.
CARD_AGE_BAND: Band = (
    [("<", 7, "1. < 1 week (new card)"), ("<", 30, "2. 1-4 weeks"), ("<", 90, "3. 1-3 months"),
     ("<", 365, "4. 3-12 months")],
    "5. > 1 year",
)

# Credit utilisation today, in quarters; values above 1 stay in the top band.
UTIL_BAND: Band = (
    [("<", Decimal("0.25"), "1. 0-25%"), ("<", Decimal("0.50"), "2. 25-50%"), ("<", Decimal("0.75"), "3. 50-75%")],
    "4. 75-100%+",
)

# Direction of the spending trend.
SPEND_DIRECTION: Band = ([(">", Decimal("0"), "Increasing"), ("=", Decimal("0"), "Flat")], "Decreasing")

# Two-level tiers used by the composite segment report.
IP_RISK_TIER: Band = ([(">=", Decimal("0.6"), "HIGH")], "LOW-MED")
DECLINE_TIER: Band = ([(">=", Decimal("0.25"), "HIGH")], "NORMAL")

_OPS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "=": lambda c, v: c == v,
}


def band(column: str | Column, spec: Band) -> Column:
    """Compile a band spec over ``column`` into a ``CASE WHEN`` chain."""
    c = F.col(column) if isinstance(column, str) else column
    rules, default = spec
    expr = None
    for op, bound, label in rules:
        cond = _OPS[op](c, F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def amount_bucket(column: str = "amount") -> Column:
    return band(column, AMOUNT_BUCKET)


def decline_band(column: str = "decline_rate_30d") -> Column:
    return band(column, DECLINE_BAND)


def ip_risk_band(column: str = "ip_risk_score") -> Column:
    return band(column, IP_RISK_BAND)


def card_age_band(column: str = "card_activation_age") -> Column:
    return band(column, CARD_AGE_BAND)


def util_band(column: str = "credit_util_today") -> Column:
    return band(column, UTIL_BAND)


def spend_direction(column: str = "spending_trend") -> Column:
    return band(column, SPEND_DIRECTION)


def ip_risk_tier(column: str = "ip_risk_score") -> Column:
    return band(column, IP_RISK_TIER)


def decline_tier(column: str = "decline_rate_30d") -> Column:
    return band(column, DECLINE_TIER)
