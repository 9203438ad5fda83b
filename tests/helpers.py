"""Small helpers for building typed transaction rows in tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from fraudlens.sources.tables import TXN_COLUMNS, TXN_SCHEMA


def txn_rows(spark, rows: list[dict]):
    """A typed transaction DataFrame; unspecified columns are NULL and txn_id counts from 1."""
    full = []
    for i, r in enumerate(rows, start=1):
        values = {"txn_id": i, **r}
        full.append(tuple(_coerce(c, values.get(c)) for c in TXN_COLUMNS))
    return spark.createDataFrame(full, TXN_SCHEMA)


def _coerce(column: str, value):
    if value is None:
        return None
    field = TXN_SCHEMA[column].dataType.simpleString()
    if field.startswith("decimal") and not isinstance(value, decimal.Decimal):
        return decimal.Decimal(str(value))
    return value


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def as_multiset(rows) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


#: When the made-up authorisation requests of the tests begin.
START = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def auth(auth_id, hours, card=1, device="d", merchant="m", mcc="1", country="DE", channel="POS", amount="10.00", approved=True, delay=0.0):
    """A made-up request, ``hours`` after the start, received ``delay`` hours later."""
    made = START + dt.timedelta(hours=hours)
    return (auth_id, card, made, made + dt.timedelta(hours=delay), device, merchant, mcc, country, channel, None if amount is None else decimal.Decimal(amount), approved)
