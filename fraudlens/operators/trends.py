"""Window analyses: daily trend with running totals, amount rank within channel, merchant rank
within country, and the exposure Pareto of merchants.

Windows run over aggregated rows (one per day, per merchant pair) or over a per-channel top-k
that Spark limits before the shuffle; no window sorts the raw transaction table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import timeparts
from fraudlens.functions.measures import (
    aggregate,
    count_rows,
    exact_mean,
    fraud_count,
    half_up,
    pct,
    rate_measures,
)
from fraudlens.operators.ordering import running_sum_in_order


def daily_fraud_trend(txns: DataFrame) -> DataFrame:
    """Daily rows and frauds, running fraud total and the mean over the last seven rows.

    Dates without rows are skipped, so the average spans seven rows, not seven days. The NULL
    date (rows without a timestamp) sorts first. The window sees one row per day.
    """
    daily = aggregate(
        txns.withColumn("txn_date", timeparts.txn_date()), ["txn_date"],
        [count_rows("daily_txns"), fraud_count("daily_fraud")],
    )
    order = F.col("txn_date").asc_nulls_first()
    running = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    last7 = Window.orderBy(order).rowsBetween(-6, 0)
    return daily.select(
        "txn_date", "daily_txns", "daily_fraud",
        F.sum("daily_fraud").over(running).alias("cumulative_fraud"),
        half_up(F.sum("daily_fraud").over(last7), 0, F.count(F.lit(1)).over(last7), 2).alias("fraud_7d_moving_avg"),
    ).orderBy(order)


def fraud_amount_rank_in_channel(txns: DataFrame, top: int = 50) -> DataFrame:
    """The frauds with the highest amount percent rank within their payment channel.

    Only frauds count. The rank is 100 * (r - 1) / (n - 1) with r - 1 the frauds of the channel
    with a smaller amount (NULL smallest), 0 when n = 1, rounded half-up to 1 place.

    Within a channel the rank grows with the amount, so only a channel's ``top`` largest
    amounts can be returned. ``row_number() <= top`` over the full output order lets Spark keep a
    per-partition top-k before the shuffle, however many rows tie; each candidate's ascending rank is then n minus the
    rows at or above its amount. Channel counts and means come from a separate aggregate.
    """
    frauds = txns.where(F.col("fraud") == 1).select("txn_id", "payment_channel", "amount", "fraud")
    stats = aggregate(frauds, ["payment_channel"], [
        count_rows("__n"), exact_mean(frauds, "amount", 2, "channel_avg_amount"),
    ])
    desc = Window.partitionBy("payment_channel").orderBy(F.col("amount").desc_nulls_last())
    full = Window.partitionBy("payment_channel").orderBy(F.col("amount").desc_nulls_last(), "txn_id")
    cand = frauds.withColumn("__row", F.row_number().over(full)).where(F.col("__row") <= top)
    cand = cand.withColumn("__rank_desc", F.rank().over(desc))
    ties = frauds.groupBy(F.col("payment_channel").alias("__c"), F.col("amount").alias("__a")).agg(
        F.count(F.lit(1)).alias("__ties")
    )
    cand = cand.join(ties, F.col("payment_channel").eqNullSafe(F.col("__c")) & F.col("amount").eqNullSafe(F.col("__a")))
    joined = cand.join(stats, cand["payment_channel"].eqNullSafe(stats["payment_channel"])).drop(stats["payment_channel"])
    smaller = F.when(
        F.col("amount").isNull(), F.lit(0)
    ).otherwise(F.col("__n") - (F.col("__rank_desc") - 1) - F.col("__ties"))
    rank_pct = F.when(
        F.col("__n") == 1, F.lit(0.0)
    ).otherwise(half_up(smaller * F.lit(100), 0, F.col("__n") - 1, 1))
    out = joined.select(
        "txn_id", "payment_channel", "amount", "fraud",
        rank_pct.alias("amount_pct_rank_in_channel"), "channel_avg_amount",
    )
    return out.orderBy(
        F.col("amount_pct_rank_in_channel").desc(), F.col("amount").desc_nulls_last(), F.col("txn_id").asc()
    ).limit(top)


def merchant_rank_in_country(txns: DataFrame, min_txns: int = 30, top: int | None = 50) -> DataFrame:
    """Rank merchants by rounded fraud rate within each country (gaps after ties); first ``top`` rows.

    The limit is global, ordered by country, rank and merchant, so later countries may be cut
    off; ``top=None`` returns every country. A row ranked above ``top`` has at least ``top`` rows
    of its own country before it, so each country is cut to its first ``top`` rows before ranking,
    however many merchants tie.
    """
    pairs = aggregate(txns, ["merchant_country", "merchant_id"], rate_measures()).where(F.col("txn_count") > min_txns)
    w = Window.partitionBy("merchant_country").orderBy(F.col("fraud_rate_pct").desc_nulls_last())
    if top is not None:
        full = Window.partitionBy("merchant_country").orderBy(
            F.col("fraud_rate_pct").desc_nulls_last(), F.col("merchant_id").asc_nulls_first()
        )
        pairs = pairs.withColumn("__row", F.row_number().over(full)).where(F.col("__row") <= top).drop("__row")
    ranked = pairs.withColumn("rank_in_country", F.rank().over(w).cast("bigint"))
    out = ranked.orderBy(
        F.col("merchant_country").asc_nulls_first(), "rank_in_country", F.col("merchant_id").asc_nulls_first()
    )
    return out.limit(top) if top is not None else out


def exposure_pareto_merchants(txns: DataFrame) -> DataFrame:
    """Merchants ranked by fraud exposure with the cumulative share of all exposure.

    Exposure is summed exactly per merchant (kept when above 0). Ranks and running sums over
    all merchants use a range-partitioned sort with per-partition offsets, not a one-task window.
    """
    cents = (F.sum(F.when(F.col("fraud") == 1, F.col("amount"))) * F.lit(100)).cast("bigint")
    per = txns.groupBy("merchant_id").agg(cents.alias("__cents")).where(F.col("__cents") > 0)
    ranked = running_sum_in_order(
        per, [F.col("__cents").desc(), F.col("merchant_id").asc_nulls_first()], "__cents"
    )
    return ranked.select(
        "merchant_id",
        (F.col("__cents").cast("decimal(38,0)") / F.lit(100)).cast("double").alias("fraud_exposure"),
        F.col("row_number").cast("bigint").alias("exposure_rank"),
        pct(F.col("running_total"), F.col("grand_total")).alias("cumulative_share_pct"),
    )


def merchant_category_drift(txns: DataFrame) -> DataFrame:
    """Month-over-month change of the fraud rate per merchant category, largest movers first.

    One row per category (NULL its own category) and calendar month with rows; rows without a
    timestamp have no month and are left out. ``prev_fraud_rate_pct`` is the category's rate in
    the calendar month just before, NULL when it had no rows then. ``rate_change_pp`` is the
    exact difference of the two unrounded rates in percentage points, rounded half-up to two
    places, so it never inherits the rounding of either rate. The window that finds the previous
    month runs over the aggregated rows (categories times months), never over transactions.
    """
    monthly = aggregate(
        txns.where(F.col("local_timestamp").isNotNull()).withColumn("month", timeparts.month_start()),
        ["mcc", "month"], [count_rows(), fraud_count()],
    )
    by_month = Window.partitionBy("mcc").orderBy("month")
    prev_month = F.lag("month").over(by_month)
    consecutive = prev_month == F.add_months(F.col("month"), -1)
    with_prev = monthly.select(
        "mcc", "month", "txn_count", "fraud_count",
        F.when(consecutive, F.lag("txn_count").over(by_month)).alias("prev_txn_count"),
        F.when(consecutive, F.lag("fraud_count").over(by_month)).alias("prev_fraud_count"),
    )
    n1, f1 = F.col("txn_count"), F.col("fraud_count")
    n0, f0 = F.col("prev_txn_count"), F.col("prev_fraud_count")
    wide = "decimal(38,0)"
    # 100 * (f1/n1 - f0/n0) = 100 * (f1*n0 - f0*n1) / (n1*n0), in exact integers.
    change_num = (f1.cast(wide) * n0.cast(wide) - f0.cast(wide) * n1.cast(wide)) * F.lit(100).cast(wide)
    out = with_prev.select(
        "mcc", "month", "txn_count", "fraud_count",
        pct(f1, n1).alias("fraud_rate_pct"),
        "prev_txn_count", "prev_fraud_count",
        pct(f0, n0).alias("prev_fraud_rate_pct"),
        half_up(change_num, 0, n1.cast(wide) * n0.cast(wide), 2).alias("rate_change_pp"),
    )
    return out.orderBy(
        F.abs("rate_change_pp").desc_nulls_last(), F.col("mcc").asc_nulls_first(), F.col("month").asc()
    )
