-- fraud_vs_legit_profile: reference statement of the result, for DuckDB over the same tables.
SELECT fraud, count(*) AS txn_count, CASE WHEN (count(amount)) > 0 THEN CAST((CASE WHEN (CAST(sum(amount) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) * 100 + (count(amount)) * 100) // (2 * (count(amount)) * 100)) AS DOUBLE) / 100 END AS avg_amount, CASE WHEN (count(ip_risk_score)) > 0 THEN CAST((CASE WHEN (CAST(sum(ip_risk_score) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(ip_risk_score) * 10000 AS HUGEINT)) * 10000 + (count(ip_risk_score)) * 10000) // (2 * (count(ip_risk_score)) * 10000)) AS DOUBLE) / 10000 END AS avg_ip_risk, CASE WHEN (count(decline_rate_30d)) > 0 THEN CAST((CASE WHEN (CAST(sum(decline_rate_30d) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(decline_rate_30d) * 10000 AS HUGEINT)) * 10000 + (count(decline_rate_30d)) * 10000) // (2 * (count(decline_rate_30d)) * 10000)) AS DOUBLE) / 10000 END AS avg_decline_rate, CASE WHEN (count(credit_util_today)) > 0 THEN CAST((CASE WHEN (CAST(sum(credit_util_today) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(credit_util_today) * 10000 AS HUGEINT)) * 10000 + (count(credit_util_today)) * 10000) // (2 * (count(credit_util_today)) * 10000)) AS DOUBLE) / 10000 END AS avg_credit_util, CASE WHEN (count(chargebacks_365d)) > 0 THEN CAST((CASE WHEN (CAST(sum(chargebacks_365d) * 1 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(chargebacks_365d) * 1 AS HUGEINT)) * 100 + (count(chargebacks_365d)) * 1) // (2 * (count(chargebacks_365d)) * 1)) AS DOUBLE) / 100 END AS avg_chargebacks, CASE WHEN (count(days_since_last_txn)) > 0 THEN CAST((CASE WHEN (CAST(sum(days_since_last_txn) * 1 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(days_since_last_txn) * 1 AS HUGEINT)) * 10 + (count(days_since_last_txn)) * 1) // (2 * (count(days_since_last_txn)) * 1)) AS DOUBLE) / 10 END AS avg_days_since_last_txn, CASE WHEN (count(night_ratio_30d)) > 0 THEN CAST((CASE WHEN (CAST(sum(night_ratio_30d) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(night_ratio_30d) * 10000 AS HUGEINT)) * 10000 + (count(night_ratio_30d)) * 10000) // (2 * (count(night_ratio_30d)) * 10000)) AS DOUBLE) / 10000 END AS avg_night_ratio, CASE WHEN (count(online_share_7d)) > 0 THEN CAST((CASE WHEN (CAST(sum(online_share_7d) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(online_share_7d) * 10000 AS HUGEINT)) * 10000 + (count(online_share_7d)) * 10000) // (2 * (count(online_share_7d)) * 10000)) AS DOUBLE) / 10000 END AS avg_online_share, CASE WHEN (count(distinct_countries_30d)) > 0 THEN CAST((CASE WHEN (CAST(sum(distinct_countries_30d) * 1 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(distinct_countries_30d) * 1 AS HUGEINT)) * 100 + (count(distinct_countries_30d)) * 1) // (2 * (count(distinct_countries_30d)) * 1)) AS DOUBLE) / 100 END AS avg_distinct_countries, CASE WHEN (count(device_diversity_30d)) > 0 THEN CAST((CASE WHEN (CAST(sum(device_diversity_30d) * 1 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(device_diversity_30d) * 1 AS HUGEINT)) * 100 + (count(device_diversity_30d)) * 1) // (2 * (count(device_diversity_30d)) * 1)) AS DOUBLE) / 100 END AS avg_device_diversity, CASE WHEN (count(mcc_entropy_30d)) > 0 THEN CAST((CASE WHEN (CAST(sum(mcc_entropy_30d) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(mcc_entropy_30d) * 10000 AS HUGEINT)) * 10000 + (count(mcc_entropy_30d)) * 10000) // (2 * (count(mcc_entropy_30d)) * 10000)) AS DOUBLE) / 10000 END AS avg_mcc_entropy
FROM card_txns GROUP BY fraud ORDER BY fraud NULLS FIRST
