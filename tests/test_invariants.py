"""Invariants across reports, and the shapes of their physical plans."""

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import kpis, profiling, scoring, segments, trends
from fraudlens.sources.tables import card_txns, risk_rules, risk_tiers


@pytest.fixture(scope="module")
def txns(spark, sf01):
    return card_txns(spark, sf01)


def test_segment_counts_add_up(txns):
    total = profiling.dataset_overview(txns).first().total_transactions
    for report in (segments.fraud_by_channel, segments.fraud_by_amount_bucket, segments.fraud_by_hour,
                   segments.fraud_by_weekday, segments.fraud_by_month, segments.fraud_by_card_age):
        assert report(txns).agg(F.sum("txn_count")).first()[0] == total
    long = segments.segment_rates_long(txns).groupBy("dimension").agg(F.sum("txn_count").alias("n")).collect()
    assert len(long) == 20 and {r.n for r in long} == {total}


def test_long_table_rows_equal_single_reports(txns):
    long = {(r.value, r.txn_count, r.fraud_count, r.fraud_rate_pct)
            for r in segments.segment_rates_long(txns).where(F.col("dimension") == "payment_channel").collect()}
    single = {tuple(r) for r in segments.fraud_by_channel(txns).collect()}
    assert long == single


def test_running_total_ends_at_all_frauds(txns):
    frauds = profiling.dataset_overview(txns).first().fraud_count
    assert trends.daily_fraud_trend(txns).collect()[-1].cumulative_fraud == frauds


def test_tier_exposure_adds_up_to_kpis(spark, sf01, txns):
    summary = scoring.risk_tier_summary(txns, risk_rules(spark, sf01), risk_tiers(spark, sf01)).collect()
    kpi = kpis.fraud_kpis(txns).first()
    assert round(sum(r.total_fraud_exposure for r in summary), 2) == kpi.total_fraud_exposure
    assert sum(r.txn_count for r in summary) == kpi.total_txns


def test_results_survive_repartitioning(txns):
    a = sorted(tuple(r) for r in segments.composite_risk_segments(txns).collect())
    b = sorted(tuple(r) for r in segments.composite_risk_segments(txns.repartition(13, "device_id")).collect())
    assert a == b


def test_reports_stay_in_the_jvm(spark, sf01, txns):
    rules, tiers = risk_rules(spark, sf01), risk_tiers(spark, sf01)
    for df in (segments.segment_rates_long(txns), scoring.risk_tier_summary(txns, rules, tiers),
               kpis.monthly_kpis(txns), trends.fraud_amount_rank_in_channel(txns)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_boolean_report_scans_once(txns):
    plan = segments.fraud_by_boolean_feature(txns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_reports_prune_columns(txns):
    plan = segments.fraud_by_channel(txns)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payment_channel:string,fraud:int>" in plan


def test_rank_in_channel_limits_before_the_shuffle(txns):
    plan = trends.fraud_amount_rank_in_channel(txns)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_distinct_devices_merge_sketches_not_rows(txns):
    from fraudlens.operators import sketches

    plan = sketches.approx_distinct_devices_by_merchant(txns)._jdf.queryExecution().executedPlan().toString()
    # The sketch is built map-side and only partial sketches cross the one shuffle.
    assert "partial_hll_sketch_agg" in plan and plan.count("Exchange hashpartitioning") == 1


def test_category_drift_windows_over_aggregates(txns):
    plan = trends.merchant_category_drift(txns)._jdf.queryExecution().executedPlan().toString()
    window_at = plan.index("Window [")
    # The partial aggregate sits below the window, so the window sees one row per category and month.
    assert "partial_count" in plan[window_at:] and "IsNotNull(local_timestamp)" in plan
