"""Profiling of the typed transaction table: overview, NULL audit, numeric summary, percentiles,
and the audit of transactions imported more than once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.measures import (
    aggregate,
    count_if,
    count_rows,
    exact_mean,
    fraud_count,
    pct,
    plain,
    rate,
)

NULL_AUDIT_COLUMNS = [
    ("null_amount", "amount"),
    ("null_currency", "currency"),
    ("null_timestamp", "local_timestamp"),
    ("null_channel", "payment_channel"),
    ("null_ip_risk", "ip_risk_score"),
    ("null_fraud", "fraud"),
]


def dataset_overview(txns: DataFrame) -> DataFrame:
    """One row: total_transactions, fraud_count, legit_count (rows - frauds), fraud_rate_pct."""
    out = aggregate(txns, [], [count_rows("total_transactions"), fraud_count(), rate(whole="total_transactions")])
    empty = F.col("total_transactions") == 0
    return out.select(
        "total_transactions",
        F.when(~empty, F.col("fraud_count")).alias("fraud_count"),
        F.when(~empty, F.col("total_transactions") - F.col("fraud_count")).alias("legit_count"),
        "fraud_rate_pct",
    )


def null_audit(txns: DataFrame) -> DataFrame:
    """One row of NULL counts for the key analysis columns (empty text is not NULL)."""
    return aggregate(txns, [], [count_if(F.col(c).isNull(), name) for name, c in NULL_AUDIT_COLUMNS])


def numeric_summary(txns: DataFrame) -> DataFrame:
    """One row: amount min, max, exact mean and sample deviation; exact means of risk features."""
    measures = [
        plain("min_amount", F.min("amount").cast("double")),
        plain("max_amount", F.max("amount").cast("double")),
        exact_mean(txns, "amount", 2, "avg_amount"),
        plain("std_amount", F.round(F.stddev_samp("amount"), 2)),
        exact_mean(txns, "decline_rate_30d", 4, "avg_decline_rate"),
        exact_mean(txns, "credit_util_today", 4, "avg_credit_util"),
        exact_mean(txns, "chargebacks_365d", 4, "avg_chargebacks"),
        exact_mean(txns, "days_since_last_txn", 1, "avg_days_since_last_txn"),
        exact_mean(txns, "ip_risk_score", 4, "avg_ip_risk_score"),
    ]
    return aggregate(txns, [], measures)


def _monotone_bucket(v):
    """A coarse, order-preserving bucket of a number: sign, binary exponent and 8 mantissa bits.

    The number of buckets is bounded (a few hundred per power of two), whatever the row count.
    """
    x = v.cast("double")
    level = F.floor(F.log2(F.abs(x)) * F.lit(256.0)).cast("bigint") + F.lit(1 << 20)
    return F.when(x == 0, F.lit(0).cast("bigint")).when(x > 0, level).otherwise(-level)


def exact_percentiles(df: DataFrame, column: str, percentiles: dict[str, str]) -> DataFrame:
    """Exact continuous percentiles (linear interpolation at p * (n - 1)) of a numeric column.

    Two bounded passes instead of gathering every distinct value in one task:

    1. count rows per order-preserving bucket (a histogram of bounded size) and find, for each
       p, the buckets holding the zero-based positions floor(p(n-1)) and ceil(p(n-1));
    2. count distinct values only inside those few buckets, rank them, pick the two neighbours
       and interpolate in exact decimal arithmetic.

    ``percentiles`` maps output column to p as decimal text, e.g. ``{"median": "0.5"}``. One
    row; no row when the column has no non-NULL value.
    """
    vals = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).withColumn("b", _monotone_bucket(F.col("v")))
    hist = vals.groupBy("b").agg(F.count(F.lit(1)).alias("cnt"))
    upto = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.select(
        "b", "cnt",
        (F.sum("cnt").over(upto) - F.col("cnt")).alias("before"),
        F.sum("cnt").over(Window.partitionBy()).alias("n"),
    )
    ps = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(Decimal(p)).alias("p")) for name, p in percentiles.items()])
    wanted = hist.select("b", "before", "cnt", "n", F.explode(ps).alias("q")).select(
        "b", "before", "cnt", "n", F.col("q.name").alias("name"),
        (F.col("q.p") * (F.col("n") - 1)).alias("pos"),
    )
    wanted = wanted.select(
        "*", F.floor("pos").cast("bigint").alias("k_lo"), F.ceil("pos").cast("bigint").alias("k_hi")
    )
    sides = wanted.select(
        "b", "before", "name", "pos", "k_lo",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("side"), F.col("k_lo").alias("k")),
            F.struct(F.lit("hi").alias("side"), F.col("k_hi").alias("k")),
        )).alias("s"),
        "cnt",
    ).where((F.col("s.k") >= F.col("before")) & (F.col("s.k") < F.col("before") + F.col("cnt")))
    targets = sides.select(
        "b", "name", "pos", "k_lo", F.col("s.side").alias("side"), (F.col("s.k") - F.col("before")).alias("local")
    )
    # At most two buckets per percentile: a broadcast of proven size.
    target_buckets = targets.select("b").distinct()
    in_targets = vals.join(F.broadcast(target_buckets), "b")
    distinct_vals = in_targets.groupBy("b", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct_vals.select("b", "v", (F.sum("c").over(w) - F.col("c")).alias("lo"), F.sum("c").over(w).alias("hi"))
    picked = targets.join(ranked, "b").where((F.col("local") >= F.col("lo")) & (F.col("local") < F.col("hi")))
    per_p = picked.groupBy("name").agg(
        F.first("pos").alias("pos"),
        F.first("k_lo").alias("k_lo"),
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"),
    )
    value = F.col("v_lo") + (F.col("pos") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo"))
    per_p = per_p.select("name", value.cast("double").alias("value"), F.lit(1).alias("__one"))
    out = per_p.groupBy("__one").agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in percentiles])
    return out.drop("__one")


def amount_percentiles(txns: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of non-NULL amounts, unrounded; no row without amounts."""
    return exact_percentiles(txns, "amount", {"median_amount": "0.5", "p95_amount": "0.95"})


def repeated_import_audit(txns: DataFrame, key: str = "txn_id") -> DataFrame:
    """Transactions imported more than once: rows equal in every column except the key.

    A 64-bit hash of the other 37 columns first finds the hashes seen twice or more; only that
    hash and a count cross the first shuffle, and the map-side partial count collapses a hot group
    of copies. Rows with a repeated hash are then grouped on all 37 columns exactly (two NULLs
    compare equal, a NULL never equals a value), so a hash collision can never merge two rows.
    """
    cols = [c for c in txns.columns if c != key]
    # Equal rows always hash alike; rows that merely collide are separated by the exact grouping.
    hashed = txns.withColumn("__h", F.xxhash64(*cols))
    repeated = hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__h")
    candidates = hashed.join(repeated, "__h", "left_semi")
    # The grouping shuffles again rather than reusing the join's partitioning on the hash: with a
    # shuffle after it, adaptive execution may split a hot hash across tasks (skew join), and the
    # map-side partial aggregate then collapses that group of copies before the final merge.
    groups = candidates.groupBy(*cols).agg(
        F.min(key).alias("first_txn_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list(key)).alias("txn_ids"),
    )
    return groups.where(F.col("copies") > 1).select("first_txn_id", "copies", "txn_ids")


def fraud_legit_share(txns: DataFrame) -> DataFrame:
    """Share of rows per label value (NULL its own row), for the donut chart."""
    per = aggregate(txns, ["fraud"], [count_rows()])
    total = F.sum("txn_count").over(Window.partitionBy())
    return per.select("fraud", "txn_count", pct(F.col("txn_count"), total).alias("share_pct")).orderBy(
        F.col("fraud").asc_nulls_first()
    )


# Behavioural means of the fraud/legitimate profile: (output column, input column, places).
PROFILE_MEANS = [
    ("avg_amount", "amount", 2),
    ("avg_ip_risk", "ip_risk_score", 4),
    ("avg_decline_rate", "decline_rate_30d", 4),
    ("avg_credit_util", "credit_util_today", 4),
    ("avg_chargebacks", "chargebacks_365d", 2),
    ("avg_days_since_last_txn", "days_since_last_txn", 1),
    ("avg_night_ratio", "night_ratio_30d", 4),
    ("avg_online_share", "online_share_7d", 4),
    ("avg_distinct_countries", "distinct_countries_30d", 2),
    ("avg_device_diversity", "device_diversity_30d", 2),
    ("avg_mcc_entropy", "mcc_entropy_30d", 4),
]


def fraud_vs_legit_profile(txns: DataFrame) -> DataFrame:
    """Per label value (NULL its own row): rows and exact means of the behavioural signals."""
    measures = [count_rows()] + [exact_mean(txns, c, d, name) for name, c, d in PROFILE_MEANS]
    return aggregate(txns, ["fraud"], measures).orderBy(F.col("fraud").asc_nulls_first())
