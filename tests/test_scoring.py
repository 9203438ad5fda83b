"""Scoring boundaries worked by hand for both rule sets, tiers, and the rule-table scorer."""

import pytest

from fraudlens.operators import scoring
from fraudlens.sources.tables import risk_rules, risk_tiers

from helpers import txn_rows

BASE = dict(cross_border=True, card_present=True, tokenised=True, ip_risk_score="0.1", decline_rate_30d="0.05",
            chargebacks_365d=0, auth_result="3DS_PASS", card_activation_age=400, device_diversity_30d=1,
            distinct_countries_30d=1, amount=100, mean_amount_30d=100, std_amount_30d=10, night_ratio_30d="0.3",
            credit_util_today="0.1", fraud=0)

CASES = [
    ({}, 0, 1),
    ({"cross_border": False}, 1, 2),
    ({"ip_risk_score": "0.3999"}, 0, 1), ({"ip_risk_score": "0.40"}, 1, 2), ({"ip_risk_score": "0.60"}, 2, 3),
    ({"decline_rate_30d": "0.2499"}, 0, 1), ({"decline_rate_30d": "0.25"}, 1, 2), ({"decline_rate_30d": "0.50"}, 2, 3),
    ({"chargebacks_365d": 1}, 1, 2), ({"chargebacks_365d": 2}, 2, 3),
    ({"auth_result": "CVV_FAIL"}, 2, 3), ({"auth_result": "PIN_FAIL"}, 0, 3),
    ({"card_activation_age": 6}, 2, 3), ({"card_activation_age": 7}, 1, 2), ({"card_activation_age": 30}, 0, 1),
    ({"device_diversity_30d": 2}, 0, 1), ({"device_diversity_30d": 3}, 1, 2),
    ({"distinct_countries_30d": 2}, 1, 1), ({"distinct_countries_30d": 3}, 2, 1),
    ({"amount": "120.00"}, 0, 1), ({"amount": "120.01"}, 2, 3),
    ({"night_ratio_30d": "0.5999"}, 0, 1), ({"night_ratio_30d": "0.60"}, 1, 0),
    ({"credit_util_today": "0.7999"}, 0, 1), ({"credit_util_today": "0.80"}, 1, 2),
    ({k: None for k in BASE}, 0, 0),
]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return risk_rules(spark, sf001), risk_tiers(spark, sf001)


def test_boundaries(spark, tables):
    rows = [{**BASE, **change} for change, _, _ in CASES]
    df = txn_rows(spark, rows)
    script = {r.txn_id: r.total_risk_score for r in scoring.risk_scores(df, *tables).collect()}
    revised = {r.txn_id: r.total_risk_score for r in scoring.risk_scores_revised(df, *tables).collect()}
    for i, (change, s, r) in enumerate(CASES, start=1):
        assert (script[i], revised[i]) == (s, r), change


def test_maximum_scores(spark, tables):
    worst = dict(cross_border=False, card_present=False, tokenised=False, ip_risk_score="0.9", decline_rate_30d="0.9",
                 chargebacks_365d=5, auth_result="CVV_FAIL", card_activation_age=1, device_diversity_30d=9,
                 distinct_countries_30d=9, amount=1000, mean_amount_30d=1, std_amount_30d=1, night_ratio_30d="0.9",
                 credit_util_today="0.9", fraud=1)
    df = txn_rows(spark, [worst, {**worst, "night_ratio_30d": "0.1"}])
    assert scoring.risk_scores(df, *tables).first().total_risk_score == 20
    assert scoring.risk_scores_revised(df, *tables).collect()[1].total_risk_score == 18


def test_tiers(spark, tables):
    rs = scoring.load_rule_set(*tables, "script")
    df = spark.createDataFrame([(s,) for s in (2, 3, 5, 6, 9, 10)], "s int")
    got = [r[0] for r in df.select(scoring.tier_column(rs, df.s)).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]


def test_rule_table_scorer_agrees_with_columns(spark, tables, sf001):
    from fraudlens.sources.tables import card_txns

    tx = card_txns(spark, sf001)
    for rule_set in ("script", "revised"):
        wide = {r.txn_id: (r.total_risk_score, r.risk_tier) for r in scoring.risk_scores(tx, *tables, rule_set).collect()}
        mapped = scoring.risk_scores_from_rule_table(tx, *tables, rule_set).collect()
        assert {r.txn_id: (r.total_risk_score, r.risk_tier) for r in mapped} == wide
        assert all(sum(r.signal_points.values()) == r.total_risk_score for r in mapped)


def test_scores_stay_in_range(spark, tables, sf001):
    from pyspark.sql import functions as F

    from fraudlens.sources.tables import card_txns

    tx = card_txns(spark, sf001)
    for rule_set, top in (("script", 20), ("revised", 18)):
        lo, hi = scoring.risk_scores(tx, *tables, rule_set).agg(F.min("total_risk_score"), F.max("total_risk_score")).first()
        assert 0 <= lo and hi <= top


def test_unknown_rule_set_is_rejected(spark, tables):
    with pytest.raises(ValueError):
        scoring.load_rule_set(*tables, "no_such_set")


def test_risk_signals_sum_to_the_score(spark, tables, sf001):
    from fraudlens.sources.tables import card_txns

    tx = card_txns(spark, sf001)
    signals = scoring.risk_signals(tx, *tables).collect()
    totals = {r.txn_id: r.total_risk_score for r in scoring.risk_scores(tx, *tables).collect()}
    names = [c for c in signals[0].asDict() if c.startswith("s_")]
    assert len(names) == 13
    assert all(sum(r[n] for n in names) == totals[r.txn_id] for r in signals)
