"""Which transactions a review team of limited size should check each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.timeparts import txn_date
from fraudlens.operators import scoring
from fraudlens.operators.kpis import with_usd_rate
from fraudlens.operators.repeats import merge_repeated_transactions


def daily_review_queue(txns: DataFrame, rules: DataFrame, tiers: DataFrame, fx_rates: DataFrame, size: int = 50, rule_set: str = "script") -> DataFrame:
    """The ``size`` riskiest transactions of each day, in the order in which to check them.

    Transactions imported several times are merged first. Higher scores come first, then higher values in USD (unknown ones last),
    then smaller ids. Those without a time are left out. Tasks keep only their own first rows of a day before these meet.
    """
    merged = merge_repeated_transactions(txns).where("local_timestamp is not null")
    kept = {"day": txn_date("local_timestamp"), **{c: F.col(c) for c in ("txn_id", "currency", "amount")}}
    scored = scoring.score_with(merged, scoring.load_rule_set(rules, tiers, rule_set), kept)
    # A rate is looked up once per currency and day.
    rates = with_usd_rate(txns.select("currency", txn_date("local_timestamp").alias("day")).distinct(), fx_rates).select("currency", "day", "rate")
    valued = scored.join(rates, ["currency", "day"], "left").withColumn("value", F.col("amount") * F.col("rate"))
    order = Window.partitionBy("day").orderBy(F.desc("total_risk_score"), F.desc_nulls_last("value"), "txn_id")
    queue = valued.withColumn("queue_rank", F.row_number().over(order)).where(F.col("queue_rank") <= size)
    return queue.select(
        F.col("day").alias("review_date"), "queue_rank", "txn_id", "total_risk_score", "risk_tier", F.round("value", 2).cast("decimal(38,2)").alias("amount_usd"))
