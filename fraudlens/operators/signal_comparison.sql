-- signal_comparison: reference statement of the result, for DuckDB over the same tables.
WITH m AS (SELECT 'amount' AS signal,
    CAST(sum(amount) FILTER (WHERE fraud = 1) * 100 AS HUGEINT) AS sf, count(amount) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(amount) FILTER (WHERE fraud = 0) * 100 AS HUGEINT) AS sl, count(amount) FILTER (WHERE fraud = 0) AS nl, 2 AS sc FROM card_txns
  UNION ALL SELECT 'ip_risk_score' AS signal,
    CAST(sum(ip_risk_score) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT) AS sf, count(ip_risk_score) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(ip_risk_score) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT) AS sl, count(ip_risk_score) FILTER (WHERE fraud = 0) AS nl, 4 AS sc FROM card_txns
  UNION ALL SELECT 'decline_rate_30d' AS signal,
    CAST(sum(decline_rate_30d) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT) AS sf, count(decline_rate_30d) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(decline_rate_30d) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT) AS sl, count(decline_rate_30d) FILTER (WHERE fraud = 0) AS nl, 4 AS sc FROM card_txns
  UNION ALL SELECT 'credit_util_today' AS signal,
    CAST(sum(credit_util_today) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT) AS sf, count(credit_util_today) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(credit_util_today) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT) AS sl, count(credit_util_today) FILTER (WHERE fraud = 0) AS nl, 4 AS sc FROM card_txns
  UNION ALL SELECT 'chargebacks_365d' AS signal,
    CAST(sum(chargebacks_365d) FILTER (WHERE fraud = 1) * 1 AS HUGEINT) AS sf, count(chargebacks_365d) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(chargebacks_365d) FILTER (WHERE fraud = 0) * 1 AS HUGEINT) AS sl, count(chargebacks_365d) FILTER (WHERE fraud = 0) AS nl, 0 AS sc FROM card_txns
  UNION ALL SELECT 'days_since_last_txn' AS signal,
    CAST(sum(days_since_last_txn) FILTER (WHERE fraud = 1) * 1 AS HUGEINT) AS sf, count(days_since_last_txn) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(days_since_last_txn) FILTER (WHERE fraud = 0) * 1 AS HUGEINT) AS sl, count(days_since_last_txn) FILTER (WHERE fraud = 0) AS nl, 0 AS sc FROM card_txns
  UNION ALL SELECT 'night_ratio_30d' AS signal,
    CAST(sum(night_ratio_30d) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT) AS sf, count(night_ratio_30d) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(night_ratio_30d) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT) AS sl, count(night_ratio_30d) FILTER (WHERE fraud = 0) AS nl, 4 AS sc FROM card_txns
  UNION ALL SELECT 'online_share_7d' AS signal,
    CAST(sum(online_share_7d) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT) AS sf, count(online_share_7d) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(online_share_7d) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT) AS sl, count(online_share_7d) FILTER (WHERE fraud = 0) AS nl, 4 AS sc FROM card_txns
  UNION ALL SELECT 'distinct_countries_30d' AS signal,
    CAST(sum(distinct_countries_30d) FILTER (WHERE fraud = 1) * 1 AS HUGEINT) AS sf, count(distinct_countries_30d) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(distinct_countries_30d) FILTER (WHERE fraud = 0) * 1 AS HUGEINT) AS sl, count(distinct_countries_30d) FILTER (WHERE fraud = 0) AS nl, 0 AS sc FROM card_txns
  UNION ALL SELECT 'device_diversity_30d' AS signal,
    CAST(sum(device_diversity_30d) FILTER (WHERE fraud = 1) * 1 AS HUGEINT) AS sf, count(device_diversity_30d) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(device_diversity_30d) FILTER (WHERE fraud = 0) * 1 AS HUGEINT) AS sl, count(device_diversity_30d) FILTER (WHERE fraud = 0) AS nl, 0 AS sc FROM card_txns
  UNION ALL SELECT 'mcc_entropy_30d' AS signal,
    CAST(sum(mcc_entropy_30d) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT) AS sf, count(mcc_entropy_30d) FILTER (WHERE fraud = 1) AS nf,
    CAST(sum(mcc_entropy_30d) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT) AS sl, count(mcc_entropy_30d) FILTER (WHERE fraud = 0) AS nl, 4 AS sc FROM card_txns)
SELECT signal,
  CASE WHEN nf > 0 THEN CAST((CASE WHEN sf < 0 THEN -1 ELSE 1 END) * ((2 * abs(sf) * 10000 + nf * CAST(pow(10, sc) AS HUGEINT)) // (2 * nf * CAST(pow(10, sc) AS HUGEINT))) AS DOUBLE) / 10000 END AS fraud_mean,
  CASE WHEN nl > 0 THEN CAST((CASE WHEN sl < 0 THEN -1 ELSE 1 END) * ((2 * abs(sl) * 10000 + nl * CAST(pow(10, sc) AS HUGEINT)) // (2 * nl * CAST(pow(10, sc) AS HUGEINT))) AS DOUBLE) / 10000 END AS legit_mean,
  CASE WHEN nf > 0 AND nl > 0 AND sl <> 0 THEN CAST((CASE WHEN ((sf * nl - sl * nf) * 100) * sign(sl * nf) < 0 THEN -1 ELSE 1 END) * ((2 * abs((sf * nl - sl * nf) * 100) * 100 + abs(sl * nf)) // (2 * abs(sl * nf))) AS DOUBLE) / 100 END AS relative_diff_pct
FROM m ORDER BY abs(CAST(sf AS DOUBLE) / nullif(nf, 0) - CAST(sl AS DOUBLE) / nullif(nl, 0)) DESC NULLS LAST, signal
