"""Calendar parts of the wall-clock ``local_timestamp`` (``timestamp_ntz``).

All parts are computed without the session time zone: ``hour`` and the ``date`` cast of a
``timestamp_ntz`` ignore it, and the weekday name is looked up from the weekday number rather than
formatted, so a daylight-saving gap in the session zone can never move a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names indexed by Spark's dayofweek (Sunday = 1 ... Saturday = 7).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

EPOCH_NTZ = "1970-01-01 00:00:00"


def ts(column: str = "local_timestamp") -> Column:
    return F.col(column)


def hour_of_day(column: str = "local_timestamp") -> Column:
    return F.hour(ts(column))


def txn_date(column: str = "local_timestamp") -> Column:
    return ts(column).cast("date")


def dow_num(column: str = "local_timestamp") -> Column:
    """Day of week, Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(txn_date(column))


def weekday_name(dow: Column) -> Column:
    """English weekday name of a weekday number (Sunday = 1); NULL stays NULL."""
    expr = None
    for i, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = F.when(dow == i, F.lit(name)) if expr is None else expr.when(dow == i, F.lit(name))
    return expr


def day_name(column: str = "local_timestamp") -> Column:
    return weekday_name(dow_num(column))


def month_start(column: str = "local_timestamp") -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(txn_date(column), "month")


def utc_wall_clock(instant: str | Column) -> Column:
    """The UTC wall-clock ``timestamp_ntz`` of a ``timestamp`` instant, independent of the session zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    secs = (F.unix_micros(c) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def lag_interval(local_ts: str, exported_at: str) -> Column:
    """exported_at minus local_timestamp, both read as wall-clock values, as a day-time interval."""
    return utc_wall_clock(exported_at) - F.col(local_ts)


def is_late(local_ts: str = "local_timestamp", exported_at: str = "exported_at", hours: int = 48) -> Column:
    """True when local_timestamp is NULL or more than ``hours`` before exported_at."""
    return F.col(local_ts).isNull() | (lag_interval(local_ts, exported_at) > F.expr(f"INTERVAL '{hours}' HOUR"))


def whole_hours(interval: Column) -> Column:
    """Whole hours of a non-negative day-time interval, rounded down."""
    return (F.extract(F.lit("DAY"), interval) * 24 + F.extract(F.lit("HOUR"), interval)).cast("bigint")
