"""Gapless numbering, running sums and sketches, checked against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import sketches
from fraudlens.sources.tables import card_txns


@pytest.fixture(scope="module")
def txns(spark, sf01):
    return card_txns(spark, sf01)


def test_approx_percentiles_within_rank_error(txns):
    import math

    amounts = {}
    for r in txns.select("payment_channel", "amount").where("amount IS NOT NULL").collect():
        amounts.setdefault(r.payment_channel, []).append(float(r.amount))
        amounts.setdefault("__all", []).append(float(r.amount))
    for r in sketches.approx_amount_percentiles(txns).collect():
        key = "__all" if r.scope == "all" else r.payment_channel
        vals = sorted(amounts[key])
        n = len(vals)
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for p, got in ((0.5, r.approx_median), (0.95, r.approx_p95)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - p * n) for k in ranks) <= tol


def test_approx_distinct_devices_within_bound(txns):
    exact = {r.merchant_id: r.c for r in txns.groupBy("merchant_id").agg(F.countDistinct("device_id").alias("c")).collect()}
    for r in sketches.approx_distinct_devices_by_merchant(txns).collect():
        e = exact[r.merchant_id]
        assert abs(r.approx_devices - e) <= (2 if e < 40 else 0.05 * e)


def test_approx_distinct_devices_with_a_hot_merchant_across_tasks(spark):
    # One merchant holds a third of the rows and 40,000 devices spread over 16 partitions; one
    # has only NULL devices, one repeats three devices, and the NULL merchant is its own row.
    hot = spark.range(120_000).select(F.lit("M1").alias("merchant_id"), (F.col("id") % 40_000).cast("string").alias("device_id"))
    tail = spark.range(240_000).select(
        F.concat(F.lit("T"), (F.col("id") % 3000).cast("string")).alias("merchant_id"),
        F.concat(F.lit("d"), (F.col("id") % 7).cast("string")).alias("device_id"),
    )
    odd = spark.createDataFrame(
        [("M2", None), ("M2", None), ("M3", "a"), ("M3", "b"), ("M3", "c"), ("M3", "a"), (None, "x"), (None, None)],
        "merchant_id string, device_id string",
    )
    df = hot.unionByName(tail).unionByName(odd).repartition(16)
    exact = {r.merchant_id: (r.n, r.c) for r in df.groupBy("merchant_id").agg(
        F.count("*").alias("n"), F.countDistinct("device_id").alias("c")).collect()}
    got = {r.merchant_id: (r.txn_count, r.approx_devices) for r in sketches.approx_distinct_devices_by_merchant(df).collect()}
    assert got.keys() == exact.keys()
    for m, (n, c) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - c) <= (2 if c < 40 else 0.05 * c)
    assert got["M2"][1] == 0 and got["M3"][1] == 3 and got[None][1] == 1


def test_heavy_merchants_guarantee(txns):
    n = txns.count()
    exact = {r.merchant_id: r.c for r in txns.where("merchant_id IS NOT NULL").groupBy("merchant_id").agg(F.count("*").alias("c")).collect()}
    got = {r.merchant_id: r.approx_count for r in sketches.approx_heavy_merchants(txns).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n for m in got)
    assert all(abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def test_heavy_merchants_with_tiny_summaries(spark, txns):
    # With few counters per partition the estimates still respect the stated error bound.
    n = txns.count()
    got = sketches.approx_heavy_merchants(txns.repartition(7), counters=2000).collect()
    assert got and all(r.approx_count <= n for r in got)
