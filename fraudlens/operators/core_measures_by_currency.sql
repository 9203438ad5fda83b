-- core_measures_by_currency: reference statement of the result, for DuckDB over the same tables.
SELECT currency, count(*) AS total_transactions, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct,
  CAST(sum(amount) FILTER (WHERE fraud = 1) AS DOUBLE) AS fraud_exposure,
  CASE WHEN (count(night_ratio_30d) FILTER (WHERE fraud = 1)) > 0 THEN CAST((CASE WHEN (CAST(sum(night_ratio_30d) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(night_ratio_30d) FILTER (WHERE fraud = 1) * 10000 AS HUGEINT)) * 10000 + (count(night_ratio_30d) FILTER (WHERE fraud = 1)) * 10000) // (2 * (count(night_ratio_30d) FILTER (WHERE fraud = 1)) * 10000)) AS DOUBLE) / 10000 END AS avg_night_ratio_fraud, CASE WHEN (count(night_ratio_30d) FILTER (WHERE fraud = 0)) > 0 THEN CAST((CASE WHEN (CAST(sum(night_ratio_30d) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(night_ratio_30d) FILTER (WHERE fraud = 0) * 10000 AS HUGEINT)) * 10000 + (count(night_ratio_30d) FILTER (WHERE fraud = 0)) * 10000) // (2 * (count(night_ratio_30d) FILTER (WHERE fraud = 0)) * 10000)) AS DOUBLE) / 10000 END AS avg_night_ratio_legit
FROM card_txns GROUP BY currency ORDER BY currency NULLS FIRST
