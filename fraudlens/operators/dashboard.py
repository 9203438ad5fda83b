"""Datasets behind the two dashboard pages that are not plain segment reports, and the refresh
job that rebuilds every dashboard table from the typed table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import bands, timeparts
from fraudlens.functions.measures import _exact_int, exact_mean, half_up, rate_measures, unscaled
from fraudlens.operators.segments import HEATMAP_CHANNELS, decline_bin
from fraudlens.session import checkpoint_dir

# Behavioural features compared between fraudulent and legitimate rows, in report order.
COMPARED_FEATURES = [
    "amount",
    "ip_risk_score",
    "decline_rate_30d",
    "credit_util_today",
    "chargebacks_365d",
    "days_since_last_txn",
    "night_ratio_30d",
    "online_share_7d",
    "distinct_countries_30d",
    "device_diversity_30d",
    "mcc_entropy_30d",
]


def signal_comparison(txns: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean of each feature over fraud and legitimate rows, and the relative difference.

    One conditional aggregation computes exact sums and counts for every feature in a single
    pass; the one-row result is then unpivoted into one row per feature, every sum brought to a
    common decimal scale, so the rounding expressions are generated once rather than once per
    feature. relative_diff_pct = 100 * (fraud - legit) / legit is taken from the exact, unrounded
    means as one integer ratio, rounded half away from zero.
    """
    features = features or COMPARED_FEATURES
    is_f, is_l = F.col("fraud") == 1, F.col("fraud") == 0
    aggs: list[Column] = []
    scales = {}
    for i, c in enumerate(features):
        dtype = txns.schema[c].dataType
        sf, s = unscaled(F.sum(F.when(is_f, F.col(c))), dtype)
        sl, _ = unscaled(F.sum(F.when(is_l, F.col(c))), dtype)
        scales[c] = s
        aggs += [
            sf.alias(f"sf{i}"), F.count(F.when(is_f, F.col(c))).alias(f"nf{i}"),
            sl.alias(f"sl{i}"), F.count(F.when(is_l, F.col(c))).alias(f"nl{i}"),
        ]
    wide = txns.agg(*aggs)
    scale = max(scales.values())

    def rescaled(col: str, c: str) -> Column:
        return _exact_int(F.col(col) * F.lit(10 ** (scale - scales[c])).cast("decimal(38,0)"))

    per_feature = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("signal"), rescaled(f"sf{i}", c).alias("sf"), F.col(f"nf{i}").alias("nf"),
                 rescaled(f"sl{i}", c).alias("sl"), F.col(f"nl{i}").alias("nl"))
        for i, c in enumerate(features)])))
    sf, nf, sl, nl = (F.col(p) for p in ("sf", "nf", "sl", "nl"))
    num = (sf * _exact_int(nl) - sl * _exact_int(nf)) * F.lit(100).cast("decimal(38,0)")
    den = sl * _exact_int(nf)
    signed_num = F.when(den < 0, -num).otherwise(num)
    rel = F.when((nf > 0) & (nl > 0) & (sl != 0), half_up(signed_num, 0, F.abs(den), 2))
    diff = (sf / _exact_int(nf) - sl / _exact_int(nl)) / F.lit(10**scale)
    long = per_feature.select(
        "signal",
        half_up(sf, scale, nf, 4).alias("fraud_mean"),
        half_up(sl, scale, nl, 4).alias("legit_mean"),
        rel.alias("relative_diff_pct"),
        F.abs(diff).cast("double").alias("abs_diff"),
    )
    return long.orderBy(F.col("abs_diff").desc_nulls_last(), "signal").drop("abs_diff")


FLAGS = ["card_present", "cross_border", "tokenised"]
RATES = ["txn_count", "fraud_count", "fraud_rate_pct"]


def shared_rates(txns: DataFrame, keys: dict[str, Column], groupings: list[tuple[str, ...]]) -> Callable[..., DataFrame]:
    """Fraud rates and mean amounts for several groupings of ``keys`` from one scan.

    Returns a function that takes the keys of one grouping and gives its rows. The transactions are aggregated
    once with grouping sets; the result, one row per group, is checkpointed, and every table reads it from there.
    """
    checkpoint_dir(txns.sparkSession)
    measures = [*rate_measures(), exact_mean(txns, "amount", 2, "avg_amount")]
    rows = txns.select("fraud", "amount", *[value.alias(name) for name, value in keys.items()])
    grouped = rows.groupingSets([[F.col(k) for k in g] for g in groupings], *[F.col(k) for k in keys])
    grouped = grouped.agg(F.grouping_id().alias("grouping"), *[a for m in measures for a in m.aggs])
    rates = grouped.select("grouping", *keys, *[m.final.alias(m.name) for m in measures]).checkpoint(eager=True)

    def pick(*chosen: str) -> DataFrame:
        # The grouping's number has a set bit for every key left out, the first key's being the highest.
        number = int("".join("0" if k in chosen else "1" for k in keys), 2)
        return rates.where(F.col("grouping") == number).select(*chosen, *RATES, "avg_amount")

    return pick


def _flag_rates(rates: Callable[..., DataFrame]) -> DataFrame:
    """The flags' rates in one table; a missing flag keeps its own row, labelled like an unset one."""
    each = [rates(f).select(F.lit(f).alias("feature"), F.coalesce(f, F.lit(False)).cast("string").alias("value"), "txn_count", "fraud_rate_pct")
            for f in FLAGS]
    return reduce(DataFrame.unionByName, each)


def _heatmap(rates: Callable[..., DataFrame]) -> DataFrame:
    """One row per auth result with a rate per channel."""
    cells = [F.max(F.when(F.col("payment_channel") == channel, F.col("fraud_rate_pct"))).alias(name) for name, channel in HEATMAP_CHANNELS]
    return rates("auth_result", "payment_channel").groupBy("auth_result").agg(*cells)


def dashboard_tables(txns: DataFrame, rules: DataFrame, tiers: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the dashboard, by name.

    All breakdowns by segment come from one shared aggregation, which runs here; the others are planned lazily.
    """
    from fraudlens.operators import kpis, profiling, scoring

    by_one_key = {
        "fraud_by_hour": "hour_of_day", "fraud_by_channel": "payment_channel", "fraud_by_amount_bucket": "amount_bucket",
        "fraud_by_entry_mode": "card_entry_mode", "fraud_by_card_age": "card_age_band", "fraud_by_decline_band": "decline_band",
        "fraud_by_device_diversity": "device_diversity_30d",
    }
    derived = {
        "hour_of_day": timeparts.hour_of_day(), "amount_bucket": bands.amount_bucket(), "card_age_band": bands.card_age_band(),
        "decline_band": bands.decline_band(), "decline_bin": decline_bin(),
    }
    groupings = [(k,) for k in [*by_one_key.values(), *FLAGS, "currency", "merchant_country"]]
    groupings += [("decline_bin", "amount_bucket"), ("auth_result", "payment_channel")]
    keys = {k: derived.get(k, F.col(k)) for g in groupings for k in g}
    rates = shared_rates(txns, keys, groupings)
    return {
        **{name: rates(key).select(key, *RATES).orderBy(F.col(key).asc_nulls_first()) for name, key in by_one_key.items()},
        "fraud_by_boolean_feature": _flag_rates(rates),
        "fraud_by_currency": rates("currency").select("currency", "txn_count", "avg_amount", "fraud_count", "fraud_rate_pct"),
        "top_fraud_countries": rates("merchant_country").select("merchant_country", *RATES).orderBy(
            F.col("fraud_rate_pct").desc_nulls_last(), F.col("merchant_country").asc_nulls_first()).limit(10),
        "decline_amount_density": rates("decline_bin", "amount_bucket").select("decline_bin", "amount_bucket", *RATES),
        "auth_result_heatmap": _heatmap(rates),
        "kpi_tiles": kpis.fraud_kpis(txns),
        "fraud_legit_share": profiling.fraud_legit_share(txns),
        "core_measures_by_currency": kpis.core_measures_by_currency(txns),
        "signal_comparison": signal_comparison(txns),
        "risk_tier_treemap": scoring.risk_tier_summary_revised(txns, rules, tiers),
        "risk_tier_lift": scoring.risk_tier_lift(txns, rules, tiers),
    }
