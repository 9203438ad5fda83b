"""Learned rule sets: planted traits get points, chance doesn't, and later rows have no influence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import scoring
from fraudlens.operators.learned_rules import MAX_TOTAL, learn_rules, tier_limits
from fraudlens.sources.tables import TXN_SCHEMA


@pytest.fixture(scope="module")
def txns(spark):
    """Made-up payments: fraud is likelier at low night shares, without a token and in two entry modes; the rest is noise."""

    def noise(seed):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / F.lit(1000.0)

    night, mode = noise(1), F.element_at(F.array(*[F.lit(m) for m in "ABCDE"]), (noise(2) * 5).cast("int") + 1)
    chance = 0.02 + F.when(night < 0.3, 0.1).otherwise(0.0) + F.when(noise(3) < 0.5, 0.0).otherwise(0.06)
    chance = chance + F.when(mode.isin("B", "D"), 0.08).otherwise(0.0)
    known = {
        "txn_id": F.col("id"), "night_ratio_30d": night, "tokenised": noise(3) < 0.5, "card_entry_mode": mode,
        "amount": noise(4) * 5_000_000, "mcc": (noise(5) * 20).cast("int"), "chargebacks_365d": (noise(6) * 3).cast("int"),
        "local_timestamp": F.lit("2024-08-01 12:00:00"), "fraud": (noise(7) < chance).cast("int"),
    }
    return spark.range(30_000).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TXN_SCHEMA.fields])


def test_planted_traits_get_points_and_noise_gets_none(spark, txns):
    rules = learn_rules(txns)
    rows = rules.orderBy("signal", "seq").collect()
    assert {(r.feature, r.op) for r in rows} == {("night_ratio_30d", "lt"), ("tokenised", "is_false"), ("card_entry_mode", "in")}
    assert [r.match_values for r in rows if r.op == "in"] == [["B", "D"]]
    assert any(abs(float(r.threshold) - 0.3) < 0.01 for r in rows if r.op == "lt")
    assert all(r.points >= 1 for r in rows)
    tiers = tier_limits(txns, rules)
    learned = scoring.load_rule_set(rules, tiers, "learned")
    assert learned.max_score <= MAX_TOTAL and [t for t, _ in learned.tiers] == ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
    rates = {r.fraud: r.score for r in scoring.score(txns, learned).groupBy("fraud").agg(F.avg("total_risk_score").alias("score")).collect()}
    assert rates[1] > rates[0]


def test_later_and_unlabelled_rows_have_no_influence(txns):
    later = txns.withColumn("local_timestamp", F.lit("2024-10-01 00:00:00").cast("timestamp_ntz")).withColumn("fraud", 1 - F.col("fraud"))
    unlabelled = txns.withColumn("fraud", F.lit(None).cast("int")).unionByName(txns.withColumn("fraud", F.lit(7)))
    timeless = txns.withColumn("local_timestamp", F.lit(None).cast("timestamp_ntz"))
    more = txns.unionByName(later).unionByName(unlabelled).unionByName(timeless)
    assert sorted(map(str, learn_rules(more).collect())) == sorted(map(str, learn_rules(txns).collect()))


@pytest.mark.parametrize("kept", ["fraud = 0", "fraud = 1", "false"])
def test_no_rules_without_both_labels(txns, kept):
    rows = txns.where(kept)
    rules = learn_rules(rows)
    assert rules.count() == 0
    assert {r.tier: r.min_score for r in tier_limits(rows, rules).collect()} == {"LOW": 0, "MEDIUM": 1, "HIGH": 2, "CRITICAL": 3}


def test_rules_may_start_earlier_than_all_rows(txns):
    assert learn_rules(txns, dt.datetime(2020, 1, 1)).count() == 0
