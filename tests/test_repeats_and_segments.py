"""Merged repeats and the segment search on hand-worked rows."""

import datetime as dt
from decimal import Decimal

from helpers import as_multiset, txn_rows

from fraudlens.operators import repeats
from fraudlens.operators.repeats import merge_repeated_transactions
from fraudlens.operators.segment_search import fraud_segment_search


def test_gaps_are_filled_from_the_smallest_id(spark):
    same = {"device_id": "D1", "merchant_id": "M1", "amount": "5.00", "local_timestamp": dt.datetime(2024, 1, 1)}
    rows = [
        {**same, "txn_id": 9, "mcc": "5311", "fraud": 0},
        {**same, "txn_id": 4, "mcc": None, "fraud": 1},
        {**same, "txn_id": 7, "mcc": "4111", "fraud": None},
        {**same, "txn_id": 2, "device_id": None},
        {**same, "txn_id": 3, "device_id": None},
    ]
    merged = merge_repeated_transactions(txn_rows(spark, rows).repartition(4))
    got = {r.txn_id: (r.device_id, r.mcc, r.fraud, r.amount, r.copies) for r in merged.collect()}
    amount = Decimal("5.00")
    assert got == {4: ("D1", "4111", 1, amount, 3), 2: (None, None, None, amount, 1), 3: (None, None, None, amount, 1)}
    again = merge_repeated_transactions(merged.drop("copies"))
    assert sorted(r.copies for r in again.collect()) == [1, 1, 1]


def test_only_repeated_rows_are_grouped(spark, monkeypatch):
    """Grouping all rows gives the same result, also for a row that comes twice with its id and a gap in what identifies it."""
    same = {"device_id": "D1", "merchant_id": "M1", "amount": "5.00", "local_timestamp": dt.datetime(2024, 1, 1)}
    rows = [{**same, "txn_id": 1}, {**same, "txn_id": 2, "mcc": "5311"}, {**same, "txn_id": 3, "device_id": "D2"}]
    rows += [{**same, "txn_id": 4, "amount": None}] * 2 + [{**same, "txn_id": 5, "amount": None}, {"txn_id": 6}, {"txn_id": 7}]
    txns = txn_rows(spark, rows)
    few = repeats.merge_repeated_transactions(txns)
    assert "LeftAnti" in few._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(repeats, "BROADCAST_ROWS", 0)
    many = repeats.merge_repeated_transactions(txns)
    assert as_multiset(few.collect()) == as_multiset(many.collect())
    assert {r.txn_id: (r.mcc, r.copies) for r in few.collect()} == {
        1: ("5311", 2), 3: (None, 1), 4: (None, 2), 5: (None, 1), 6: (None, 1), 7: (None, 1)}


def test_a_pair_is_found_where_single_traits_are_not(spark):
    rows = [{"payment_channel": c, "cross_border": b, "fraud": int(c == "POS" and b)} for c in ("POS", "ATM") for b in (True, False)]
    found = {r.segment: tuple(r)[1:] for r in fraud_segment_search(txn_rows(spark, rows * 5)).collect()}
    assert found["payment_channel=POS"] == (1, 10, 5, 50.0, 2.0)
    assert found["payment_channel=POS & cross_border=true"] == (2, 5, 5, 100.0, 4.0)
    assert set(found) == {"payment_channel=POS", "cross_border=true", "payment_channel=POS & cross_border=true"}


def test_no_rows_and_no_frauds(spark):
    rows = txn_rows(spark, [{"payment_channel": "POS", "fraud": 0}, {"payment_channel": None, "fraud": None}])
    assert fraud_segment_search(rows).count() == 0
    assert fraud_segment_search(rows.limit(0)).count() == 0
    assert merge_repeated_transactions(rows.limit(0)).count() == 0
