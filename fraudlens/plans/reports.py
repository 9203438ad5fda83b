"""Batch reports over the typed transaction table (and, for scoring, the rule and tier tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import (
    card_history,
    card_testing,
    change_points,
    dashboard,
    drift,
    graph,
    kpis,
    models,
    outliers,
    profiles,
    profiling,
    repeats,
    review_queue,
    risk_propagation,
    scoring,
    segment_search,
    segments,
    sketches,
    trends,
)
from fraudlens.sources.tables import card_auths, card_txns, risk_rules, risk_tiers, table_path


def _rules(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return card_txns(spark, base_dir), risk_rules(spark, base_dir), risk_tiers(spark, base_dir)


def fraud_by_amount_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by amount band; 100,000 exactly and NULL amounts fall in the top band."""
    return segments.fraud_by_amount_bucket(card_txns(spark, base_dir))


def fraud_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per payment channel, highest rate first."""
    return segments.fraud_by_channel(card_txns(spark, base_dir))


def fraud_by_entry_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per card entry mode, highest rate first."""
    return segments.fraud_by_entry_mode(card_txns(spark, base_dir))


def fraud_by_auth_result(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per authentication result, highest rate first."""
    return segments.fraud_by_auth_result(card_txns(spark, base_dir))


def fraud_by_term_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per terminal location, highest rate first."""
    return segments.fraud_by_term_location(card_txns(spark, base_dir))


def fraud_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate and exact mean amount per currency; avg_amount is the third column."""
    return segments.fraud_by_currency(card_txns(spark, base_dir))


def fraud_by_boolean_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate for each raw value of the three card flags, from a single scan."""
    return segments.fraud_by_boolean_feature(card_txns(spark, base_dir))


def fraud_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by hour of day of the wall-clock transaction time."""
    return segments.fraud_by_hour(card_txns(spark, base_dir))


def fraud_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by weekday: full English name and number (Sunday = 1)."""
    return segments.fraud_by_weekday(card_txns(spark, base_dir))


def fraud_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly fraud rate; month is the first day of the calendar month."""
    return segments.fraud_by_month(card_txns(spark, base_dir))


def channel_auth_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top channel x auth-result pairs by fraud rate among pairs with more than ``min_txns`` rows."""
    return segments.channel_auth_risk(card_txns(spark, base_dir))


def flag_risk_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate for every observed combination of the three flags; no subtotals."""
    return segments.flag_risk_matrix(card_txns(spark, base_dir))


def fraud_by_decline_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by 30-day decline-rate band; NULL falls in the top band."""
    return segments.fraud_by_decline_band(card_txns(spark, base_dir))


def fraud_by_chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per 365-day chargeback count, ascending, NULL first."""
    return segments.fraud_by_chargebacks(card_txns(spark, base_dir))


def fraud_by_ip_risk_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate and mean amount by IP risk band; NULL falls in the top band."""
    return segments.fraud_by_ip_risk_band(card_txns(spark, base_dir))


def top_fraud_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The devices with the most frauds (ties by device id)."""
    return segments.top_fraud_devices(card_txns(spark, base_dir))


def top_fraud_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merchants with the largest fraud exposure (ties by merchant id)."""
    return segments.top_fraud_merchants(card_txns(spark, base_dir))


def top_fraud_mcc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant categories with the highest fraud rate among those with more than ``min_txns`` rows."""
    return segments.top_fraud_mcc(card_txns(spark, base_dir))


def fraud_by_card_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by card activation age band; 365 days and NULL fall in the top band."""
    return segments.fraud_by_card_age(card_txns(spark, base_dir))


def utilisation_trend_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate on the grid of credit-utilisation band by spending-trend direction."""
    return segments.utilisation_trend_grid(card_txns(spark, base_dir))


def composite_risk_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top multi-signal segments by fraud rate with their exposure."""
    return segments.composite_risk_segments(card_txns(spark, base_dir))


def fraud_by_country_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per distinct_countries_30d value read as a category code, highest rate first."""
    return segments.fraud_by_country_code(card_txns(spark, base_dir))


def top_fraud_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merchant countries with the highest fraud rate."""
    return segments.top_fraud_countries(card_txns(spark, base_dir))


def fraud_by_device_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per count of distinct devices the customer used in 30 days."""
    return segments.fraud_by_device_diversity(card_txns(spark, base_dir))


def decline_amount_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate on a grid of decline-rate bins by amount band (a bounded stand-in for a scatter plot)."""
    return segments.decline_amount_density(card_txns(spark, base_dir))


def auth_result_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate matrix: one row per auth result, one column per payment channel."""
    return segments.auth_result_heatmap(card_txns(spark, base_dir))


def hour_weekday_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate on the weekday (Sunday = 1) by hour-of-day grid of wall-clock time."""
    return segments.hour_weekday_grid(card_txns(spark, base_dir))


def monthly_channel_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly fraud rate and exposure per payment channel."""
    return segments.monthly_channel_trend(card_txns(spark, base_dir))


def daily_channel_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volume, frauds and exposure per payment channel."""
    return segments.daily_channel_kpis(card_txns(spark, base_dir))


def segment_rates_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """All one-dimension fraud-rate breakdowns in one long table, from a single scan."""
    return segments.segment_rates_long(card_txns(spark, base_dir))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: total_transactions, fraud_count, legit_count (rows - frauds), fraud_rate_pct."""
    return profiling.dataset_overview(card_txns(spark, base_dir))


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of NULL counts for the key analysis columns (empty text is not NULL)."""
    return profiling.null_audit(card_txns(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: amount min, max, exact mean and sample deviation; exact means of risk features."""
    return profiling.numeric_summary(card_txns(spark, base_dir))


def amount_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 95th percentile of non-NULL amounts, unrounded; no row without amounts."""
    return profiling.amount_percentiles(card_txns(spark, base_dir))


def repeated_import_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions imported more than once: rows equal in every column except the key."""
    return profiling.repeated_import_audit(card_txns(spark, base_dir))


def fraud_legit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rows per label value (NULL its own row), for the donut chart."""
    return profiling.fraud_legit_share(card_txns(spark, base_dir))


def daily_fraud_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rows and frauds, running fraud total and the mean over the last seven rows."""
    return trends.daily_fraud_trend(card_txns(spark, base_dir))


def fraud_amount_rank_in_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frauds with the highest amount percent rank within their payment channel."""
    return trends.fraud_amount_rank_in_channel(card_txns(spark, base_dir))


def merchant_rank_in_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank merchants by rounded fraud rate within each country (gaps after ties); first ``top`` rows."""
    return trends.merchant_rank_in_country(card_txns(spark, base_dir))


def merchant_category_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change of the fraud rate per merchant category, largest movers first."""
    return trends.merchant_category_drift(card_txns(spark, base_dir))


def exposure_pareto_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants ranked by fraud exposure with the cumulative share of all exposure."""
    return trends.exposure_pareto_merchants(card_txns(spark, base_dir))


def monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The KPI row per calendar month of the wall-clock timestamp (NULL month its own row)."""
    return kpis.monthly_kpis(card_txns(spark, base_dir))


def core_measures_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core measures per transaction currency (amounts are never converted)."""
    return kpis.core_measures_by_currency(card_txns(spark, base_dir))


def currency_exposure_converted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud exposure per currency, also in USD at the daily rates, so that it can be added up."""
    return kpis.currency_exposure_converted(card_txns(spark, base_dir), spark.read.parquet(table_path(base_dir, "fx_rates")))


def publish_kpi_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the KPI row as a view and return it read back through the view."""
    return kpis.publish_kpi_view(card_txns(spark, base_dir))


def signal_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each feature over fraud and legitimate rows, and the relative difference."""
    return dashboard.signal_comparison(card_txns(spark, base_dir))


def risk_scores_revised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every transaction under the revised rule set (12 signals, 0-18)."""
    return scoring.risk_scores_revised(*_rules(spark, base_dir))


def risk_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per risk tier under a rule set: volume, actual frauds, rate, mean score, mean amount, exposure."""
    return scoring.risk_tier_summary(*_rules(spark, base_dir))


def risk_tier_summary_revised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per risk tier under the revised rule set: the data behind the dashboard treemap."""
    return scoring.risk_tier_summary_revised(*_rules(spark, base_dir))


def risk_tier_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate of each tier against the overall rate, as lift = tier rate / overall rate."""
    return scoring.risk_tier_lift(*_rules(spark, base_dir))


def signal_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule set and signal: hits, frauds among hits, hit rate, precision and recall."""
    return scoring.signal_hit_rates(*_rules(spark, base_dir))


def score_threshold_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule set and threshold 0..max: rows flagged (score >= threshold), their frauds, precision, recall."""
    return scoring.score_threshold_curve(*_rules(spark, base_dir))


def rule_set_tier_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-tabulate each transaction's tier under two rule sets, with frauds."""
    return scoring.rule_set_tier_crosstab(*_rules(spark, base_dir))


def risk_tier_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per payment channel within each risk tier."""
    return scoring.risk_tier_by_channel(*_rules(spark, base_dir))


def risk_scores_from_rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score under any rule set of the rule table, signals as a map from signal name to points."""
    return scoring.risk_scores_from_rule_table(*_rules(spark, base_dir))


def merchant_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant: volume, frauds, rate, exposure, distinct devices, high-tier share, mean score."""
    return profiles.merchant_risk_profile(*_rules(spark, base_dir))


def device_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-NULL device: volume, frauds, merchants reached, first and last use, highest score."""
    return profiles.device_risk_profile(*_rules(spark, base_dir))


def approx_amount_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amounts per payment channel and overall."""
    return sketches.approx_amount_percentiles(card_txns(spark, base_dir))


def approx_distinct_devices_by_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct non-NULL devices per merchant."""
    return sketches.approx_distinct_devices_by_merchant(card_txns(spark, base_dir))


def approx_heavy_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with approximate counts, in one pass."""
    return sketches.approx_heavy_merchants(card_txns(spark, base_dir))


def fraud_ring_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per component with at least ``min_devices`` devices: id, sizes, fraud rows and amount."""
    return graph.fraud_ring_components(card_txns(spark, base_dir))


def learned_signal_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per term ('intercept' or a signal): the fitted weight and the rows used."""
    return models.learned_signal_weights(*_rules(spark, base_dir))


def fraud_probability_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on rows labelled 0 or 1 and return txn_id and fraud_probability for every row."""
    return models.fraud_probability_model(card_txns(spark, base_dir))


def model_holdout_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: how well the classifier and both rule sets rank frauds among later, unseen transactions."""
    return models.model_holdout_comparison(*_rules(spark, base_dir))


def fraud_segment_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of up to three traits in which fraud concentrates."""
    return segment_search.fraud_segment_search(card_txns(spark, base_dir))


def merge_repeated_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One complete row per transaction, however often it was imported, with its number of copies."""
    return repeats.merge_repeated_transactions(card_txns(spark, base_dir))


def fraud_vs_legit_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label value (NULL its own row): rows and exact means of the behavioural signals."""
    return profiling.fraud_vs_legit_profile(card_txns(spark, base_dir))


def risk_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction: the carried columns and the points of every signal, without a total."""
    return scoring.risk_signals(*_rules(spark, base_dir))


def rule_set_backtest_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule set and calendar month: rows, frauds, rows flagged (in ``flagged_tiers``), flagged"""
    return scoring.rule_set_backtest_by_month(*_rules(spark, base_dir))


def card_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per authorisation request: what the card's own history said at that moment."""
    return card_history.card_history_features(card_auths(spark, base_dir))


def card_testing_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of small test payments on a card, with the large payment that followed."""
    return card_testing.card_testing_sequences(card_auths(spark, base_dir))


def compromised_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants that later-tested cards had visited far more often than other cards."""
    return card_testing.compromised_merchants(card_auths(spark, base_dir))


def fraud_risk_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fraud risk of every device and merchant, given whom it deals with."""
    return risk_propagation.fraud_risk_propagation(card_txns(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each feature has moved since the classifier's training period, per month."""
    return drift.feature_drift(card_txns(spark, base_dir))


def fraud_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady fraud rate in each merchant's history."""
    return change_points.fraud_change_points(card_txns(spark, base_dir))


def transaction_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual the values of every transaction are, without labels."""
    return outliers.transaction_outliers(card_txns(spark, base_dir))


def daily_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions that a review team should check each day, riskiest first."""
    return review_queue.daily_review_queue(*_rules(spark, base_dir), spark.read.parquet(table_path(base_dir, "fx_rates")))
