"""Per-merchant and per-device risk profiles for monitoring.

Both are one grouped aggregation over scored rows. Distinct counts (devices per merchant,
merchants per device) are planned by Spark as a first shuffle on (key, distinct value), so a
merchant holding a tenth or a third of all rows is spread over many tasks before its final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.measures import (
    aggregate,
    count_if,
    count_rows,
    exact_mean,
    exposure,
    fraud_count,
    pct,
    plain,
    rate_measures,
)
from fraudlens.operators.scoring import load_rule_set, score_with

HIGH_TIERS = ["HIGH", "CRITICAL"]


def merchant_risk_profile(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "script") -> DataFrame:
    """Per merchant: volume, frauds, rate, exposure, distinct devices, high-tier share, mean score."""
    rs = load_rule_set(rules, tiers, rule_set)
    scored = score_with(txns, rs, {c: F.col(c) for c in ["merchant_id", "device_id", "fraud", "amount"]})
    out = aggregate(scored, ["merchant_id"], rate_measures() + [
        exposure("fraud_exposure"),
        plain("distinct_devices", F.count_distinct("device_id")),
        count_if(F.col("risk_tier").isin(HIGH_TIERS), "__high"),
        exact_mean(scored, "total_risk_score", 2, "avg_risk_score"),
    ])
    return out.select(
        "merchant_id", "txn_count", "fraud_count", "fraud_rate_pct", "fraud_exposure", "distinct_devices",
        pct(F.col("__high"), F.col("txn_count")).alias("high_risk_share_pct"), "avg_risk_score",
    )


def device_risk_profile(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "script") -> DataFrame:
    """Per non-NULL device: volume, frauds, merchants reached, first and last use, highest score."""
    rs = load_rule_set(rules, tiers, rule_set)
    scored = score_with(
        txns.where(F.col("device_id").isNotNull()), rs,
        {c: F.col(c) for c in ["device_id", "merchant_id", "fraud", "local_timestamp"]},
    )
    return aggregate(scored, ["device_id"], [
        count_rows(),
        fraud_count(),
        plain("distinct_merchants", F.count_distinct("merchant_id")),
        plain("first_seen", F.min("local_timestamp")),
        plain("last_seen", F.max("local_timestamp")),
        plain("max_risk_score", F.max("total_risk_score")),
    ])
