"""Reports worked out by hand on six payments under a rule set of two signals."""

import datetime as dt
from decimal import Decimal

import pytest

from fraudlens.operators import dashboard, profiles, scoring, segments
from fraudlens.sources.tables import RULES_SCHEMA, TIERS_SCHEMA

from helpers import txn_rows

DAYS = [dt.datetime(2024, 8, day, 9) for day in range(1, 6)] + [dt.datetime(2024, 9, 1, 9)]
COLUMNS = ["merchant_id", "device_id", "ip_risk_score", "cross_border", "fraud", "amount", "payment_channel", "auth_result"]
# Scores: 3, 2, 1, 0, 0, 0.
ROWS = [
    ("m1", "d1", "0.9", False, 1, 100, "POS", "A"),
    ("m1", "d2", "0.9", True, 0, 50, "POS", "A"),
    ("m1", "d1", "0.1", False, 1, 10, "ATM", "A"),
    ("m2", "d1", "0.1", True, 0, 40, "ATM", "B"),
    (None, None, None, None, None, None, "POS", "B"),
    ("m2", "d2", "0.1", True, 0, 20, "Kiosk", "C"),
]


@pytest.fixture(scope="module")
def txns(spark):
    return txn_rows(spark, [{**dict(zip(COLUMNS, row)), "local_timestamp": day} for row, day in zip(ROWS, DAYS)])


@pytest.fixture(scope="module")
def rule_tables(spark):
    rules = [("own", "s_cross_border", 1, "cross_border", "is_false", None, None, 1), ("own", "s_ip_risk", 1, "ip_risk_score", "ge", Decimal("0.5"), None, 2)]
    tiers = [("own", "HIGH", 3), ("own", "MEDIUM", 1), ("own", "LOW", 0)]
    return spark.createDataFrame(rules, RULES_SCHEMA), spark.createDataFrame(tiers, TIERS_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_signal_hit_rates(txns, rule_tables):
    assert _rows(scoring.signal_hit_rates(txns, *rule_tables, rule_sets=("own",))) == [
        ("own", "s_cross_border", 2, 2, 33.33, 100.0, 100.0), ("own", "s_ip_risk", 2, 1, 33.33, 50.0, 50.0)]


def test_score_threshold_curve(txns, rule_tables):
    assert _rows(scoring.score_threshold_curve(txns, *rule_tables, rule_sets=("own",))) == [
        ("own", 0, 6, 2, 33.33, 100.0), ("own", 1, 3, 2, 66.67, 100.0), ("own", 2, 2, 1, 50.0, 50.0), ("own", 3, 1, 1, 100.0, 50.0)]


def test_risk_tier_lift(txns, rule_tables):
    assert _rows(scoring.risk_tier_lift(txns, *rule_tables, rule_set="own")) == [
        ("HIGH", 1, 1, 100.0, 33.33, 3.0), ("MEDIUM", 2, 1, 50.0, 33.33, 1.5), ("LOW", 3, 0, 0.0, 33.33, 0.0)]


def test_risk_tier_by_channel(txns, rule_tables):
    assert _rows(scoring.risk_tier_by_channel(txns, *rule_tables, rule_set="own")) == [
        ("HIGH", "POS", 1, 1, 100.0), ("LOW", "ATM", 1, 0, 0.0), ("LOW", "Kiosk", 1, 0, 0.0), ("LOW", "POS", 1, 0, 0.0),
        ("MEDIUM", "ATM", 1, 1, 100.0), ("MEDIUM", "POS", 1, 0, 0.0)]


def test_rule_set_backtest_by_month(txns, rule_tables):
    assert _rows(scoring.rule_set_backtest_by_month(txns, *rule_tables, rule_sets=("own",))) == [
        ("own", dt.date(2024, 8, 1), 5, 2, 1, 1, 100.0, 50.0), ("own", dt.date(2024, 9, 1), 1, 0, 0, 0, None, None)]


def test_merchant_risk_profile(txns, rule_tables):
    found = {r[0]: r[1:] for r in _rows(profiles.merchant_risk_profile(txns, *rule_tables, rule_set="own"))}
    assert found == {"m1": (3, 2, 66.67, 110.0, 2, 33.33, 2.0), "m2": (2, 0, 0.0, 0.0, 2, 0.0, 0.0), None: (1, 0, 0.0, 0.0, 0, 0.0, 0.0)}


def test_device_risk_profile(txns, rule_tables):
    found = {r[0]: r[1:] for r in _rows(profiles.device_risk_profile(txns, *rule_tables, rule_set="own"))}
    assert found == {"d1": (3, 2, 2, DAYS[0], DAYS[3], 3), "d2": (2, 0, 2, DAYS[1], DAYS[5], 2)}


def test_signal_comparison(txns):
    assert _rows(dashboard.signal_comparison(txns, ["ip_risk_score", "amount"])) == [
        ("amount", 55.0, 36.6667, 50.0), ("ip_risk_score", 0.5, 0.3667, 36.36)]


def test_auth_result_heatmap(txns):
    others = (None,) * 5
    assert _rows(segments.auth_result_heatmap(txns)) == [("A", 50.0, 100.0, *others), ("B", 0.0, 0.0, *others), ("C", None, None, *others)]
