"""Periods of steady fraud rate in each merchant's history.

A period costs a fixed amount and the surprise of its labels under its own fraud rate; the cheapest division into periods is
sought. Transactions are first counted per merchant and day. Most merchants are settled right there: one period is best
if it costs no more than two periods must. Only the others' days are brought together, one row for each day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.measures import pct
from fraudlens.functions.timeparts import txn_date

#: Costs closer than this count as equal.
_EQUAL = 1e-9


def _surprise(rows: np.ndarray, frauds: np.ndarray) -> np.ndarray:
    """-k ln(k / n) - (n - k) ln((n - k) / n), where 0 ln 0 is 0."""
    def term(part: np.ndarray) -> np.ndarray:
        return part * np.log(np.maximum(part, 1) / rows)

    return -term(frauds) - term(rows - frauds)


def cheapest_periods(rows: np.ndarray, frauds: np.ndarray, period_cost: float) -> list[tuple[int, int]]:
    """(first, last) day of each period of the cheapest division of days with these counts.

    Of equally cheap ones, that with the fewest periods, then with the earlier end where they first differ.
    """
    days = len(rows)
    rows, frauds = np.concatenate([[0], np.cumsum(rows)]), np.concatenate([[0], np.cumsum(frauds)])
    cost, periods, ends = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.zeros(days, np.int64)
    for start in range(days - 1, -1, -1):  # the cheapest way from each day on
        total = period_cost + _surprise(rows[start + 1 :] - rows[start], frauds[start + 1 :] - frauds[start]) + cost[start + 1 :]
        best = np.flatnonzero(total <= total.min() + _EQUAL)
        end = best[np.argmin(periods[start + 1 + best])]
        cost[start], periods[start], ends[start] = total[end], periods[start + 1 + end] + 1, start + end
    found, start = [], 0
    while start < days:
        found.append((start, int(ends[start])))
        start = int(ends[start]) + 1
    return found


def _divide(batches: Iterator[pa.RecordBatch], period_cost: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for merchant, days in zip(batch["merchant_id"].to_pylist(), batch["days"].to_pylist()):
            rows, frauds = np.array([d["rows"] for d in days]), np.array([d["frauds"] for d in days])
            for first, last in cheapest_periods(rows, frauds, period_cost):
                own = slice(first, last + 1)
                out.append((merchant, days[first]["day"], days[last]["day"], int(rows[own].sum()), int(frauds[own].sum())))
        names = ["merchant_id", "period_start", "period_end", "txn_count", "fraud_count"]
        kinds = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)], names)


def fraud_change_points(txns: DataFrame, period_cost: float = 10.0) -> DataFrame:
    """One row per merchant and period of steady fraud rate: first and last day, transactions, frauds and their rate.

    Uses labelled transactions with a merchant and a time. A merchant with a steady rate has one row. A higher
    ``period_cost`` gives fewer periods.
    """
    used = txns.where(F.col("fraud").isin(0, 1) & F.col("merchant_id").isNotNull() & F.col("local_timestamp").isNotNull())
    daily = used.groupBy("merchant_id", txn_date("local_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.sum("fraud").alias("frauds"))
    merchants = daily.groupBy("merchant_id").agg(
        F.min("day").alias("period_start"), F.max("day").alias("period_end"), F.sum("rows").alias("txn_count"), F.sum("frauds").alias("fraud_count"),
        F.sort_array(F.collect_list(F.struct("day", "rows", "frauds"))).alias("days"))

    def term(part: Column) -> Column:
        return F.when(part > 0, part * F.ln(part / F.col("txn_count"))).otherwise(0.0)

    whole = -term(F.col("fraud_count")) - term(F.col("txn_count") - F.col("fraud_count"))
    is_steady = whole <= period_cost
    columns = ["merchant_id", "period_start", "period_end", "txn_count", "fraud_count"]
    divided = merchants.where(~is_steady).select("merchant_id", "days").mapInArrow(
        lambda batches: _divide(batches, period_cost), "merchant_id string, period_start date, period_end date, txn_count long, fraud_count long")
    found = merchants.where(is_steady).select(*columns).unionByName(divided)
    return found.withColumn("fraud_rate_pct", pct(F.col("fraud_count"), F.col("txn_count")))
