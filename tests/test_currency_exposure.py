"""Converted exposure on hand-worked rows."""

import datetime as dt
from decimal import Decimal

from helpers import txn_rows

from fraudlens.operators.kpis import currency_exposure_converted


def test_latest_rate_up_to_the_day(spark):
    rows = [
        {"currency": "EUR", "fraud": 1, "amount": "10.00", "local_timestamp": dt.datetime(2024, 1, 6, 23, 59)},
        {"currency": "EUR", "fraud": 1, "amount": "0.05", "local_timestamp": dt.datetime(2024, 1, 8)},
        {"currency": "EUR", "fraud": 1, "amount": "7.00", "local_timestamp": dt.datetime(2023, 1, 1)},
        {"currency": "EUR", "fraud": 0, "amount": "99.00", "local_timestamp": dt.datetime(2024, 1, 8)},
        {"currency": None, "fraud": 1, "amount": None, "local_timestamp": dt.datetime(2024, 1, 8)},
        {"currency": "JPY", "fraud": 0, "amount": "5.00", "local_timestamp": None},
    ]
    rates = spark.createDataFrame(
        [("EUR", dt.date(2024, 1, 5), Decimal("1.1")), ("EUR", dt.date(2024, 1, 8), Decimal("1.3"))],
        "currency string, rate_date date, usd_per_unit decimal(18,10)",
    )
    found = {r[0]: tuple(r)[1:] for r in currency_exposure_converted(txn_rows(spark, rows), rates).collect()}
    zero = Decimal("0.00")
    assert found["EUR"] == (3, Decimal("17.05"), Decimal("11.07"), 1, Decimal("7.00"))
    assert found[None] == (1, zero, zero, 1, zero)
    assert found["JPY"] == (0, zero, zero, 0, zero)
