"""Fraud rate by segment.

Every report here is one grouped aggregation over the transaction table: a partial aggregate in
the scan stage, one hash shuffle of at most (groups x partitions) rows, and a final aggregate.
Because the partial aggregate collapses each key map-side, a merchant or channel holding a third
of all rows costs no more than any other key. Filters on the aggregate (minimum support) and
top-k limits run after the final aggregate; Spark plans ``orderBy(...).limit(k)`` as a
``TakeOrderedAndProject`` without a full sort.

Group keys keep NULL as its own group and compare text exactly as stored. Orders are made total
by appending the group keys ascending (NULL first), so a limit always returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import bands, timeparts
from fraudlens.functions.measures import (
    Measure,
    aggregate,
    count_if,
    count_rows,
    exact_mean,
    exact_sum,
    exposure,
    fraud_count,
    pct,
    rate_measures,
)


def _asc(names: list[str]) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def segment_rates(
    txns: DataFrame,
    keys: list[str],
    derived: dict[str, Column] | None = None,
    extra: list[Measure] | None = None,
    having: Column | None = None,
    order: list[Column] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Fraud rate per group: the keys, txn_count, fraud_count, fraud_rate_pct, then ``extra``.

    ``derived`` adds computed key columns (bands, calendar parts) before grouping. ``having``
    filters groups, ``order`` sorts them (the keys ascending are always appended as tie-breakers)
    and ``limit`` keeps the first rows.
    """
    df = txns
    for name, expr in (derived or {}).items():
        df = df.withColumn(name, expr)
    out = aggregate(df, keys, rate_measures() + (extra or []))
    if having is not None:
        out = out.filter(having)
    sort = list(order or []) + _asc(keys)
    out = out.orderBy(*sort)
    if limit is not None:
        out = out.limit(limit)
    return out


def _rate_desc() -> list[Column]:
    return [F.col("fraud_rate_pct").desc_nulls_last()]


def _by_key_rate_desc(txns: DataFrame, key: str) -> DataFrame:
    return segment_rates(txns, [key], order=_rate_desc())


def fraud_by_amount_bucket(txns: DataFrame) -> DataFrame:
    """Fraud rate by amount band; 100,000 exactly and NULL amounts fall in the top band."""
    return segment_rates(txns, ["amount_bucket"], {"amount_bucket": bands.amount_bucket()})


def fraud_by_channel(txns: DataFrame) -> DataFrame:
    """Fraud rate per payment channel, highest rate first."""
    return _by_key_rate_desc(txns, "payment_channel")


def fraud_by_entry_mode(txns: DataFrame) -> DataFrame:
    """Fraud rate per card entry mode, highest rate first."""
    return _by_key_rate_desc(txns, "card_entry_mode")


def fraud_by_auth_result(txns: DataFrame) -> DataFrame:
    """Fraud rate per authentication result, highest rate first."""
    return _by_key_rate_desc(txns, "auth_result")


def fraud_by_term_location(txns: DataFrame) -> DataFrame:
    """Fraud rate per terminal location, highest rate first."""
    return _by_key_rate_desc(txns, "term_location")


def fraud_by_currency(txns: DataFrame) -> DataFrame:
    """Fraud rate and exact mean amount per currency; avg_amount is the third column."""
    out = segment_rates(txns, ["currency"], extra=[exact_mean(txns, "amount", 2, "avg_amount")], order=_rate_desc())
    return out.select("currency", "txn_count", "avg_amount", "fraud_count", "fraud_rate_pct")


def fraud_by_boolean_feature(txns: DataFrame) -> DataFrame:
    """Fraud rate for each raw value of the three card flags, from a single scan.

    The flags are unpivoted into (feature, raw value) rows and grouped on the raw value, so true,
    false and NULL stay three groups; the label is applied afterwards: 'true' for true and
    'false' for both false and NULL.
    """
    flags = ["card_present", "cross_border", "tokenised"]
    long = txns.select("fraud", *flags).unpivot(["fraud"], flags, "feature", "raw")
    out = aggregate(long, ["feature", "raw"], rate_measures())
    out = out.withColumn("value", F.when(F.col("raw"), F.lit("true")).otherwise(F.lit("false")))
    return out.orderBy("feature", "value", F.col("raw").asc_nulls_first()).select(
        "feature", "value", "txn_count", "fraud_rate_pct"
    )


def fraud_by_hour(txns: DataFrame) -> DataFrame:
    """Fraud rate by hour of day of the wall-clock transaction time."""
    return segment_rates(txns, ["hour_of_day"], {"hour_of_day": timeparts.hour_of_day()})


def fraud_by_weekday(txns: DataFrame) -> DataFrame:
    """Fraud rate by weekday: full English name and number (Sunday = 1)."""
    out = segment_rates(
        txns, ["dow_num"], {"dow_num": timeparts.dow_num()}
    )
    return out.select(
        timeparts.weekday_name(F.col("dow_num")).alias("day_of_week"),
        "dow_num",
        "txn_count",
        "fraud_count",
        "fraud_rate_pct",
    ).orderBy(F.col("dow_num").asc_nulls_first())


def fraud_by_month(txns: DataFrame) -> DataFrame:
    """Monthly fraud rate; month is the first day of the calendar month."""
    return segment_rates(txns, ["month"], {"month": timeparts.month_start()})


def channel_auth_risk(txns: DataFrame, min_txns: int = 50, top: int = 20) -> DataFrame:
    """Top channel x auth-result pairs by fraud rate among pairs with more than ``min_txns`` rows."""
    return segment_rates(
        txns,
        ["payment_channel", "auth_result"],
        extra=[exact_mean(txns, "amount", 2, "avg_amount")],
        having=F.col("txn_count") > min_txns,
        order=_rate_desc(),
        limit=top,
    )


def flag_risk_matrix(txns: DataFrame) -> DataFrame:
    """Fraud rate for every observed combination of the three flags; no subtotals."""
    return segment_rates(
        txns,
        ["cross_border", "card_present", "tokenised"],
        extra=[exact_mean(txns, "amount", 2, "avg_amount"), exact_mean(txns, "ip_risk_score", 4, "avg_ip_risk")],
        order=_rate_desc(),
    )


def fraud_by_decline_band(txns: DataFrame) -> DataFrame:
    """Fraud rate by 30-day decline-rate band; NULL falls in the top band."""
    return segment_rates(txns, ["decline_band"], {"decline_band": bands.decline_band()})


def fraud_by_chargebacks(txns: DataFrame) -> DataFrame:
    """Fraud rate per 365-day chargeback count, ascending, NULL first."""
    return segment_rates(txns, ["chargebacks_365d"])


def fraud_by_ip_risk_band(txns: DataFrame) -> DataFrame:
    """Fraud rate and mean amount by IP risk band; NULL falls in the top band."""
    return segment_rates(
        txns, ["ip_risk_band"], {"ip_risk_band": bands.ip_risk_band()},
        extra=[exact_mean(txns, "amount", 2, "avg_amount")],
    )


def top_fraud_devices(txns: DataFrame, top: int = 20) -> DataFrame:
    """The devices with the most frauds (ties by device id)."""
    return segment_rates(
        txns, ["device_id"], extra=[exact_mean(txns, "amount", 2, "avg_amount")],
        having=F.col("fraud_count") > 0, order=[F.col("fraud_count").desc()], limit=top,
    )


def top_fraud_merchants(txns: DataFrame, top: int = 20) -> DataFrame:
    """The merchants with the largest fraud exposure (ties by merchant id)."""
    return segment_rates(
        txns, ["merchant_id"], extra=[exposure("total_fraud_amount")],
        having=F.col("fraud_count") > 0, order=[F.col("total_fraud_amount").desc()], limit=top,
    )


def top_fraud_mcc(txns: DataFrame, min_txns: int = 100, top: int = 20) -> DataFrame:
    """Merchant categories with the highest fraud rate among those with more than ``min_txns`` rows."""
    return segment_rates(
        txns, ["mcc"],
        extra=[exact_mean(txns, "mcc_entropy_30d", 4, "avg_mcc_entropy"), exposure("total_fraud_amount")],
        having=F.col("txn_count") > min_txns, order=_rate_desc(), limit=top,
    )


def fraud_by_card_age(txns: DataFrame) -> DataFrame:
    """Fraud rate by card activation age band; 365 days and NULL fall in the top band."""
    return segment_rates(txns, ["card_age_band"], {"card_age_band": bands.card_age_band()})


def utilisation_trend_grid(txns: DataFrame) -> DataFrame:
    """Fraud rate on the grid of credit-utilisation band by spending-trend direction."""
    return segment_rates(
        txns, ["util_band", "spend_direction"],
        {"util_band": bands.util_band(), "spend_direction": bands.spend_direction()},
        order=_rate_desc(),
    )


def composite_risk_segments(txns: DataFrame, min_txns: int = 20, top: int = 25) -> DataFrame:
    """Top multi-signal segments by fraud rate with their exposure."""
    return segment_rates(
        txns,
        ["cross_border", "card_present", "auth_result", "card_entry_mode", "ip_risk_tier", "decline_tier"],
        {"ip_risk_tier": bands.ip_risk_tier(), "decline_tier": bands.decline_tier()},
        extra=[exposure("total_fraud_exposure")],
        having=F.col("txn_count") > min_txns,
        order=_rate_desc(),
        limit=top,
    )


def fraud_by_country_code(txns: DataFrame) -> DataFrame:
    """Fraud rate per distinct_countries_30d value read as a category code, highest rate first."""
    return _by_key_rate_desc(txns, "distinct_countries_30d")


def top_fraud_countries(txns: DataFrame, top: int = 10) -> DataFrame:
    """The merchant countries with the highest fraud rate."""
    return segment_rates(txns, ["merchant_country"], order=_rate_desc(), limit=top)


def fraud_by_device_diversity(txns: DataFrame) -> DataFrame:
    """Fraud rate per count of distinct devices the customer used in 30 days."""
    return segment_rates(txns, ["device_diversity_30d"])


def decline_bin(bin_width: str = "0.05") -> Column:
    """The exact lower edge of the decline rate's bin."""
    width = F.lit(bin_width).cast("decimal(10,4)")
    return (F.floor(F.col("decline_rate_30d") / width) * width).cast("decimal(10,2)")


def decline_amount_density(txns: DataFrame, bin_width: str = "0.05") -> DataFrame:
    """Fraud rate on a grid of decline-rate bins by amount band (a bounded stand-in for a scatter plot).

    decline_bin is the exact lower edge floor(rate / width) * width as decimal(10,2).
    """
    return segment_rates(
        txns, ["decline_bin", "amount_bucket"], {"decline_bin": decline_bin(bin_width), "amount_bucket": bands.amount_bucket()}
    )


# Channel columns of the heatmap, in display order: (output column, payment_channel value).
HEATMAP_CHANNELS = [
    ("rate_pos", "POS"),
    ("rate_atm", "ATM"),
    ("rate_mobile_app", "Mobile App"),
    ("rate_web_browser", "Web Browser"),
    ("rate_smartwatch", "Smartwatch"),
    ("rate_ivr", "IVR"),
    ("rate_api", "API"),
]


def auth_result_heatmap(txns: DataFrame) -> DataFrame:
    """Fraud rate matrix: one row per auth result, one column per payment channel.

    One aggregation with conditional counts per channel (a pivot with fixed values), so an
    auth result seen only on other channels still gets its row, all NULL.
    """
    measures: list[Measure] = []
    for col_name, channel in HEATMAP_CHANNELS:
        on = F.col("payment_channel") == F.lit(channel)
        n = count_if(on, f"__n_{col_name}")
        k = count_if(on & (F.col("fraud") == 1), f"__k_{col_name}")
        measures += [n, k]
    grouped = txns.groupBy("auth_result").agg(*[a for m in measures for a in m.aggs])
    cols = [pct(F.col(f"__k_{c}"), F.col(f"__n_{c}")).alias(c) for c, _ in HEATMAP_CHANNELS]
    return grouped.select("auth_result", *cols).orderBy(F.col("auth_result").asc_nulls_first())


def hour_weekday_grid(txns: DataFrame) -> DataFrame:
    """Fraud rate on the weekday (Sunday = 1) by hour-of-day grid of wall-clock time."""
    return segment_rates(
        txns, ["dow_num", "hour_of_day"], {"dow_num": timeparts.dow_num(), "hour_of_day": timeparts.hour_of_day()}
    )


def monthly_channel_trend(txns: DataFrame) -> DataFrame:
    """Monthly fraud rate and exposure per payment channel."""
    return segment_rates(
        txns, ["month", "payment_channel"], {"month": timeparts.month_start()},
        extra=[exposure("fraud_exposure")],
    )


def daily_channel_kpis(txns: DataFrame) -> DataFrame:
    """Daily volume, frauds and exposure per payment channel."""
    df = txns.withColumn("txn_date", timeparts.txn_date())
    out = aggregate(
        df, ["txn_date", "payment_channel"],
        [count_rows(), fraud_count(), exact_sum("amount", "volume", zero_if_empty=True), exposure("fraud_exposure")],
    )
    return out.orderBy(*_asc(["txn_date", "payment_channel"]))


# Dimensions of the long segment table: (dimension name, expression giving its value).
def _long_dimensions() -> list[tuple[str, Column]]:
    def text(c: Column) -> Column:
        return c.cast("string")

    def flag(name: str) -> Column:
        return F.when(F.col(name), F.lit("true")).when(~F.col(name), F.lit("false"))

    return [
        ("payment_channel", F.col("payment_channel")),
        ("card_entry_mode", F.col("card_entry_mode")),
        ("auth_result", F.col("auth_result")),
        ("term_location", F.col("term_location")),
        ("currency", F.col("currency")),
        ("merchant_country", F.col("merchant_country")),
        ("mcc", F.col("mcc")),
        ("amount_bucket", bands.amount_bucket()),
        ("decline_band", bands.decline_band()),
        ("ip_risk_band", bands.ip_risk_band()),
        ("card_age_band", bands.card_age_band()),
        ("hour_of_day", text(timeparts.hour_of_day())),
        ("dow_num", text(timeparts.dow_num())),
        ("month", F.date_format(timeparts.month_start(), "yyyy-MM-dd")),
        ("chargebacks_365d", text(F.col("chargebacks_365d"))),
        ("device_diversity_30d", text(F.col("device_diversity_30d"))),
        ("distinct_countries_30d", text(F.col("distinct_countries_30d"))),
        ("card_present", flag("card_present")),
        ("cross_border", flag("cross_border")),
        ("tokenised", flag("tokenised")),
    ]


def segment_rates_long(txns: DataFrame) -> DataFrame:
    """All one-dimension fraud-rate breakdowns in one long table, from a single scan.

    Each row is projected to its 20 (dimension, value) text pairs and unpivoted; the unpivot
    (an ``Expand``) and the partial aggregate run in the same stage, so the 20x rows are never
    materialised or shuffled - only (dimension, value) partial counts cross the network.
    """
    dims = _long_dimensions()
    projected = txns.select("fraud", *[expr.alias(name) for name, expr in dims])
    long = projected.unpivot(["fraud"], [name for name, _ in dims], "dimension", "value")
    out = aggregate(long, ["dimension", "value"], rate_measures())
    return out.orderBy("dimension", F.col("value").asc_nulls_first())
