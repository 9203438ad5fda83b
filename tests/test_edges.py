"""Hand-worked edge cases: exact rounding, empty input, band edges, time zones, window frames."""

import datetime as dt

from pyspark.sql import functions as F

from fraudlens.operators import kpis, profiling, segments, trends

from helpers import txn_rows


def test_rate_is_exact_decimal_half_up(spark):
    rows = [{"fraud": 1}] * 23 + [{"fraud": 0}] * 137
    out = profiling.dataset_overview(txn_rows(spark, rows)).first()
    assert out.fraud_rate_pct == 14.38  # double arithmetic would give 14.37
    assert (out.total_transactions, out.fraud_count, out.legit_count) == (160, 23, 137)


def test_overview_of_empty_table(spark):
    out = profiling.dataset_overview(txn_rows(spark, [{"fraud": 1}]).where("false")).collect()
    assert [tuple(r) for r in out] == [(0, None, None, None)]


def test_null_labels_count_as_legitimate_in_overview(spark):
    out = profiling.dataset_overview(txn_rows(spark, [{"fraud": 1}, {"fraud": None}, {"fraud": 0}])).first()
    assert (out.fraud_count, out.legit_count) == (1, 2)


def test_exact_mean_is_not_rounded_early(spark):
    rows = [{"amount": "0.01"}] * 10000 + [{"amount": "0"}] * 10001
    out = profiling.numeric_summary(txn_rows(spark, rows)).first()
    assert out.avg_amount == 0.0  # 0.004999.. rounds down; a pre-rounded mean would give 0.01


def test_single_amount_has_no_deviation(spark):
    assert profiling.numeric_summary(txn_rows(spark, [{"amount": 5}])).first().std_amount is None


def test_exact_percentiles_interpolate(spark):
    rows = [{"amount": a} for a in (1, 2, 3, 10)] + [{"amount": None}]
    out = profiling.amount_percentiles(txn_rows(spark, rows)).collect()
    assert [(r.median_amount, r.p95_amount) for r in out] == [(2.5, 8.95)]


def test_percentiles_of_no_amounts_give_no_row(spark):
    assert profiling.amount_percentiles(txn_rows(spark, [{"amount": None}])).count() == 0


def test_percentiles_match_brute_force_on_skewed_values(spark):
    import random

    rnd = random.Random(5)
    # Made-up amounts for the test: a hot value holding a third of the rows, negatives and zeros.
    values = [7.77] * 400 + [0] * 50 + [round(rnd.uniform(-50, 5000), 2) for _ in range(750)]
    df = txn_rows(spark, [{"amount": v} for v in values])
    got = profiling.exact_percentiles(df, "amount", {"p10": "0.1", "p50": "0.5", "p99": "0.99"}).first()
    s = sorted(values)
    for name, p in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
        pos = p * (len(s) - 1)
        lo, hi = int(pos // 1), int(-(-pos // 1))
        expect = s[lo] + (pos - lo) * (s[hi] - s[lo])
        assert abs(getattr(got, name) - expect) < 1e-6


def test_amount_band_edges(spark):
    rows = [{"amount": a} for a in ("999.99", "1000", "100000", None)]
    out = {r.amount_bucket: r.txn_count for r in segments.fraud_by_amount_bucket(txn_rows(spark, rows)).collect()}
    assert out == {"1. < 1K": 1, "2. 1K - 10K": 1, "5. > 100K": 2}


def test_decline_band_edges(spark):
    rows = [{"decline_rate_30d": v} for v in ("-0.01", "0", "0.10", "0.50", None)]
    out = {r.decline_band: r.txn_count for r in segments.fraud_by_decline_band(txn_rows(spark, rows)).collect()}
    assert out == {"2. < 10%": 1, "1. 0%": 1, "3. 10-25%": 1, "5. >= 50%": 2}


def test_card_age_band_edges(spark):
    rows = [{"card_activation_age": v} for v in (6, 7, 364, 365)]
    got = [r.card_age_band for r in segments.fraud_by_card_age(txn_rows(spark, rows)).collect()]
    assert got == ["1. < 1 week (new card)", "2. 1-4 weeks", "4. 3-12 months", "5. > 1 year"]


def test_grid_nulls_fall_in_last_bands(spark):
    out = segments.utilisation_trend_grid(txn_rows(spark, [{"fraud": 0}])).first()
    assert (out.util_band, out.spend_direction) == ("4. 75-100%+", "Decreasing")


def test_boolean_feature_null_is_a_second_false_row(spark):
    rows = [{"card_present": True}, {"card_present": False}, {"card_present": None}]
    out = [r for r in segments.fraud_by_boolean_feature(txn_rows(spark, rows)).collect() if r.feature == "card_present"]
    assert sorted(r.value for r in out) == ["false", "false", "true"]


def test_hour_and_weekday_ignore_session_time_zone(spark):
    df = txn_rows(spark, [{"local_timestamp": dt.datetime(2024, 3, 10, 2, 30), "fraud": 0}])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert segments.fraud_by_hour(df).first().hour_of_day == 2
            w = segments.fraud_by_weekday(df).first()
            assert (w.day_of_week, w.dow_num) == ("Sunday", 1)
            assert segments.fraud_by_month(df).first().month == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_min_support_is_strict(spark):
    rows = [{"payment_channel": "A", "auth_result": "X"}] * 50 + [{"payment_channel": "B", "auth_result": "X"}] * 51
    out = segments.channel_auth_risk(txn_rows(spark, rows)).collect()
    assert [r.payment_channel for r in out] == ["B"]


def test_daily_trend_window_spans_rows_not_days(spark):
    rows = []
    for i in range(8):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * i)
        rows += [{"local_timestamp": day, "fraud": 1}] * (i + 1)
    last = trends.daily_fraud_trend(txn_rows(spark, rows)).collect()[-1]
    assert (last.cumulative_fraud, last.fraud_7d_moving_avg) == (36, 5.0)


def test_amount_rank_in_channel(spark):
    rows = [{"payment_channel": "A", "amount": a, "fraud": 1} for a in (10, 10, 40)]
    rows += [{"payment_channel": "A", "amount": 1000, "fraud": 0}, {"payment_channel": "B", "amount": 5, "fraud": 1}]
    out = trends.fraud_amount_rank_in_channel(txn_rows(spark, rows)).collect()
    by_id = {r.txn_id: (r.amount_pct_rank_in_channel, r.channel_avg_amount) for r in out}
    assert by_id == {1: (0.0, 20.0), 2: (0.0, 20.0), 3: (100.0, 20.0), 5: (0.0, 5.0)}


def test_amount_rank_matches_percent_rank_with_many_ties(spark):
    import random

    rnd = random.Random(11)
    rows = [{"payment_channel": rnd.choice(["A", "B", None]), "amount": rnd.choice([None, 1, 2, 2, 3, 50, 50]), "fraud": 1}
            for _ in range(300)]
    df = txn_rows(spark, rows)
    got = {r.txn_id: r.amount_pct_rank_in_channel for r in trends.fraud_amount_rank_in_channel(df, top=1000).collect()}
    from pyspark.sql import Window

    w = Window.partitionBy("payment_channel").orderBy(F.col("amount").asc_nulls_first())
    brute = df.select("txn_id", F.round(F.percent_rank().over(w) * 100, 1).alias("r")).collect()
    assert got == {r.txn_id: r.r for r in brute}


def test_merchant_rank_ties_leave_gaps(spark):
    rows = []
    for m, frauds in (("M1", 4), ("M2", 4), ("M3", 2)):
        rows += [{"merchant_country": "AA", "merchant_id": m, "fraud": 1}] * frauds
        rows += [{"merchant_country": "AA", "merchant_id": m, "fraud": 0}] * (40 - frauds)
    out = trends.merchant_rank_in_country(txn_rows(spark, rows)).collect()
    assert [(r.merchant_id, r.rank_in_country) for r in out] == [("M1", 1), ("M2", 1), ("M3", 3)]


def test_merchant_rank_limit_is_global(spark):
    rows = []
    for i in range(60):
        rows += [{"merchant_country": "AA", "merchant_id": f"M{i:02d}", "fraud": 0}] * 31
    rows += [{"merchant_country": "ZZ", "merchant_id": "Z", "fraud": 0}] * 31
    out = trends.merchant_rank_in_country(txn_rows(spark, rows)).collect()
    assert len(out) == 50 and {r.merchant_country for r in out} == {"AA"}


def test_kpis_with_only_legitimate_rows(spark):
    out = kpis.fraud_kpis(txn_rows(spark, [{"amount": 5, "fraud": 0}])).first()
    assert (out.total_fraud_exposure, out.avg_fraud_amount, out.avg_legit_amount) == (0.0, None, 5.0)


def test_published_view_reads_back(spark):
    df = txn_rows(spark, [{"amount": 5, "fraud": 1, "cross_border": True, "card_present": False}])
    out = kpis.publish_kpi_view(df).first()
    assert spark.catalog.tableExists("vw_fraud_kpis")
    assert (out.cross_border_frauds, out.cnp_frauds, out.total_fraud_exposure) == (1, 1, 5.0)


def test_exposure_pareto_running_share(spark):
    rows = [{"merchant_id": m, "amount": a, "fraud": 1} for m, a in (("A", 50), ("B", 30), ("C", 20), ("C", 0))]
    rows.append({"merchant_id": "D", "amount": 99, "fraud": 0})
    out = trends.exposure_pareto_merchants(txn_rows(spark, rows)).orderBy("exposure_rank").collect()
    assert [(r.merchant_id, r.exposure_rank, r.cumulative_share_pct) for r in out] == [
        ("A", 1, 50.0), ("B", 2, 80.0), ("C", 3, 100.0)]


def test_repeated_imports_respect_nulls(spark):
    rows = [{"device_id": "d", "amount": 1}, {"device_id": "d", "amount": 1}, {"device_id": "d", "amount": None},
            {"device_id": None, "amount": None}, {"device_id": None, "amount": None}]
    out = profiling.repeated_import_audit(txn_rows(spark, rows)).collect()
    assert [(r.first_txn_id, r.copies, r.txn_ids) for r in sorted(out, key=lambda r: r.first_txn_id)] == [(1, 2, [1, 2]), (4, 2, [4, 5])]


def test_category_drift_uses_calendar_months_and_exact_change(spark):
    def month(m, d=3):
        return dt.datetime(2024, m, d, 12)

    rows = (
        # 5411: January 1 of 3 fraud, February 0 of 3, April 1 of 1 (March has no rows).
        [{"mcc": "5411", "local_timestamp": month(1), "fraud": f} for f in (1, 0, 0)]
        + [{"mcc": "5411", "local_timestamp": month(2), "fraud": 0}] * 3
        + [{"mcc": "5411", "local_timestamp": month(4), "fraud": 1}]
        # NULL category is its own series; a row without a timestamp has no month.
        + [{"mcc": None, "local_timestamp": month(1), "fraud": 0}, {"mcc": None, "local_timestamp": month(2), "fraud": 1}]
        + [{"mcc": "5411", "local_timestamp": None, "fraud": 1}]
    )
    out = trends.merchant_category_drift(txn_rows(spark, rows)).collect()
    got = [(r.mcc, r.month.month, r.fraud_rate_pct, r.prev_fraud_rate_pct, r.rate_change_pp) for r in out]
    assert got == [
        (None, 2, 100.0, 0.0, 100.0),
        ("5411", 2, 0.0, 33.33, -33.33),
        (None, 1, 0.0, None, None),
        ("5411", 1, 33.33, None, None),
        ("5411", 4, 100.0, None, None),
    ]
