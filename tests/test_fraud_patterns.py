"""Testing sequences, spreading risk, returning devices, drift, change points, outliers and the review queue, on made-up rows."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from helpers import START, auth, txn_rows
from pyspark.sql import functions as F

from fraudlens.operators import card_testing, change_points, device_overlap, drift, repeats, review_queue, risk_propagation, scoring
from fraudlens.plans import refresh
from fraudlens.sources.tables import AUTHS_SCHEMA, card_txns, risk_rules, risk_tiers


def test_cashout_follows_the_run(spark):
    rows = [auth(i, i / 2, amount="20") for i in range(1, 4)]  # a run: half an hour apart
    rows += [auth(4, 1.2, amount="500"), auth(5, 1.5, amount="100")]  # within the run, and at its last instant
    rows += [auth(9, 1.5 + 7 * 24, amount="100"), auth(8, 1.5 + 7 * 24, amount="101"), auth(7, 30, amount="99.99"), auth(6, 31, amount="900", approved=False)]
    rows += [auth(20 + i, 500 + i * 1.001, amount="1") for i in range(3)]  # too far apart
    rows += [auth(30 + i, 600 + i, amount="1") for i in range(3)] + [auth(40, 602 + 7 * 24.01, amount="100")]  # too late
    found = card_testing.card_testing_sequences(spark.createDataFrame(rows, AUTHS_SCHEMA)).collect()
    assert [(r.tests, r.cashout_auth_id, r.first_test_at.astimezone(dt.timezone.utc)) for r in found] == [(3, 8, START + dt.timedelta(hours=0.5))]


def test_risk_settles_at_the_only_solution(spark):
    random = np.random.default_rng(5)
    rows = [{"device_id": f"d{random.integers(40)}", "merchant_id": "hub" if i % 3 else f"m{random.integers(9)}", "fraud": int(random.random() < 0.2)} for i in range(300)]
    rows += [{"device_id": "clean", "merchant_id": "far", "fraud": 0}, {"device_id": "clean", "merchant_id": None, "fraud": 1}]
    found = {(r.kind, r.id): r.risk for r in risk_propagation.fraud_risk_propagation(txn_rows(spark, rows)).collect()}
    nodes = {n: k for k, n in enumerate(found)}
    weights, own = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for r in rows[:-1]:
        a, b = nodes["device", r["device_id"]], nodes["merchant", r["merchant_id"]]
        weights[a, b] += 1
        weights[b, a] += 1
        own[[a, b]] += r["fraud"]
    counts = weights.sum(axis=1)
    exact = np.linalg.solve(np.eye(len(nodes)) - weights / counts[:, None] / 2, own / counts / 2)
    assert max(abs(found[n] - exact[k]) for n, k in nodes.items()) < 1e-6
    assert found["device", "clean"] == found["merchant", "far"] == 0


def test_risk_settles_in_few_rounds(spark, monkeypatch):
    random = np.random.default_rng(6)
    rows = [{"device_id": f"d{random.integers(60)}", "merchant_id": f"m{random.integers(20)}", "fraud": int(random.random() < 0.1)} for i in range(900)]
    stored, checkpoint = [], type(txn_rows(spark, rows)).checkpoint
    monkeypatch.setattr(type(txn_rows(spark, rows)), "checkpoint", lambda frame, eager=True: stored.append(frame) or checkpoint(frame, eager))
    risk_propagation.fraud_risk_propagation(txn_rows(spark, rows))
    # Three tables before the rounds, two after them, and one for each round.
    assert len(stored) <= 3 + 2 + 7


def test_returning_devices_from_stored_days(spark, sf001, monkeypatch):
    refresh.merchant_device_overlap(spark, sf001)
    monkeypatch.setattr(device_overlap, "daily_devices", None)  # later questions don't read transactions again
    year = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    found = refresh.merchant_device_overlap(spark, sf001, year, year)
    exact = card_txns(spark, sf001).where("local_timestamp is not null").groupBy("merchant_id").agg(F.count_distinct("device_id").alias("n")).where("merchant_id is not null and n > 0")
    joined = found.join(exact, "merchant_id")
    assert joined.count() == found.count() == exact.count()
    assert joined.where("devices_first != n or devices_second != n or devices_both != n").isEmpty()


def test_sketches_of_large_merchants_stay_close(spark):
    days = spark.range(600_000).select(
        F.lit("m").alias("merchant_id"), F.col("id").cast("string").alias("device_id"),
        F.expr("timestampadd(DAY, cast(id % 3 as int), timestamp_ntz'2024-01-01 00:00:00')").alias("local_timestamp"))
    daily = device_overlap.daily_devices(days)
    first, second = [(dt.date(2024, 1, a), dt.date(2024, 1, a + 1)) for a in (1, 2)]
    row = device_overlap.device_overlap(daily, first, second).first()
    assert abs(row.devices_first - 400_000) < 12_000 and abs(row.devices_second - 400_000) < 12_000 and abs(row.devices_both - 200_000) < 6_000


def test_drift_is_close_to_the_exact_distance(spark):
    day = {True: dt.datetime(2023, 5, 1), False: dt.datetime(2024, 2, 9)}
    rows = [{"amount": i % 50 if old else 25 + i % 50, "currency": "EUR" if old or i % 4 else None, "cross_border": i % 2 == 0, "local_timestamp": day[old]}
            for old in (True, False) for i in range(1000)]
    txns = txn_rows(spark, rows + [{"amount": 10**6}])
    found = {r.feature: r for r in drift.feature_drift(txns).collect()}
    assert abs(found["amount"].distance - 0.5) < 0.005 and abs(found["currency"].distance - 0.25) < 1e-9
    assert found["cross_border"].distance < 1e-9 and found["ip_risk_score"].distance == 0 and found["amount"].txn_count == 1000
    assert all(r.distance is None for r in drift.feature_drift(txns, dt.datetime(2020, 1, 1)).collect())


def test_periods_are_the_cheapest_ones():
    def cost(rows, frauds):
        n, k = sum(rows), sum(frauds)
        return 2.0 - sum(x * np.log(x / n) for x in (k, n - k) if x)

    random = np.random.default_rng(2)
    for days in range(1, 8):
        for _ in range(15):
            rows = random.integers(1, 9, days)
            frauds = np.minimum(rows, random.integers(0, 5, days) * random.integers(0, 2, days))
            options = []
            for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, days), k) for k in range(days)):
                edges = [0, *cuts, days]
                spans = list(zip(edges[:-1], edges[1:]))
                options.append((round(sum(cost(rows[a:b], frauds[a:b]) for a, b in spans), 8), len(spans), [b for _, b in spans], spans))
            best = min(options)[3]
            assert change_points.cheapest_periods(rows, frauds, 2.0) == [(a, b - 1) for a, b in best]


def test_change_points_date_a_change(spark):
    first = dt.datetime(2024, 1, 1)
    rows = [{"merchant_id": "m", "local_timestamp": first + dt.timedelta(days=d, hours=h), "fraud": int(30 <= d < 50 and h % 2 == 0)} for d in range(80) for h in range(6)]
    rows += [{"merchant_id": "steady", "local_timestamp": first + dt.timedelta(days=d), "fraud": int(d % 10 == 0)} for d in range(80)]
    found = change_points.fraud_change_points(txn_rows(spark, rows)).orderBy("merchant_id", "period_start").collect()
    assert [(r.merchant_id, (r.period_start - first.date()).days, r.txn_count, r.fraud_count, r.fraud_rate_pct) for r in found] == [
        ("m", 0, 180, 0, 0.0), ("m", 30, 120, 60, 50.0), ("m", 50, 180, 0, 0.0), ("steady", 0, 80, 8, 10.0)]


@pytest.mark.parametrize("size", [2, 50])
def test_review_queue_takes_the_riskiest_once(spark, sf001, size):
    txns, rules, tiers = card_txns(spark, sf001), risk_rules(spark, sf001), risk_tiers(spark, sf001)
    rates = spark.read.parquet(os.path.join(sf001, "fx_rates.parquet"))
    found = review_queue.daily_review_queue(txns, rules, tiers, rates, size).collect()
    published = {}
    for r in sorted(rates.collect(), key=lambda r: r.rate_date):
        published.setdefault(r.currency, []).append((r.rate_date, r.usd_per_unit))
    merged = repeats.merge_repeated_transactions(txns)
    scores = {r.txn_id: r.total_risk_score for r in scoring.risk_scores(merged, rules, tiers).collect()}
    days = {}
    for r in merged.where("local_timestamp is not null").collect():
        rate = next((usd for day, usd in reversed(published.get(r.currency, [])) if day <= r.local_timestamp.date()), None)
        value = None if rate is None or r.amount is None else r.amount * rate
        days.setdefault(r.local_timestamp.date(), []).append((-scores[r.txn_id], value is None, -(value or 0), r.txn_id))
    expected = {(day, k + 1): row[3] for day, rows in days.items() for k, row in enumerate(sorted(rows)[:size])}
    assert {(r.review_date, r.queue_rank): r.txn_id for r in found} == expected
