-- monthly_kpis: reference statement of the result, for DuckDB over the same tables.
SELECT CAST(date_trunc('month', local_timestamp) AS DATE) AS month, count(*) AS total_txns, count(*) FILTER (WHERE fraud = 1) AS total_fraud, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct,
  CAST(sum(amount) AS DOUBLE) AS total_volume, CAST(coalesce(sum(amount) FILTER (WHERE fraud = 1), 0) AS DOUBLE) AS total_fraud_exposure,
  CASE WHEN (count(amount) FILTER (WHERE fraud = 1)) > 0 THEN CAST((CASE WHEN (CAST(sum(amount) FILTER (WHERE fraud = 1) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(amount) FILTER (WHERE fraud = 1) * 100 AS HUGEINT)) * 100 + (count(amount) FILTER (WHERE fraud = 1)) * 100) // (2 * (count(amount) FILTER (WHERE fraud = 1)) * 100)) AS DOUBLE) / 100 END AS avg_fraud_amount, CASE WHEN (count(amount) FILTER (WHERE fraud = 0)) > 0 THEN CAST((CASE WHEN (CAST(sum(amount) FILTER (WHERE fraud = 0) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(amount) FILTER (WHERE fraud = 0) * 100 AS HUGEINT)) * 100 + (count(amount) FILTER (WHERE fraud = 0)) * 100) // (2 * (count(amount) FILTER (WHERE fraud = 0)) * 100)) AS DOUBLE) / 100 END AS avg_legit_amount,
  CASE WHEN (count(ip_risk_score)) > 0 THEN CAST((CASE WHEN (CAST(sum(ip_risk_score) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(ip_risk_score) * 10000 AS HUGEINT)) * 10000 + (count(ip_risk_score)) * 10000) // (2 * (count(ip_risk_score)) * 10000)) AS DOUBLE) / 10000 END AS avg_ip_risk_score,
  count(*) FILTER (WHERE fraud = 1 AND cross_border) AS cross_border_frauds,
  count(*) FILTER (WHERE fraud = 1 AND NOT card_present) AS cnp_frauds
FROM card_txns GROUP BY 1 ORDER BY 1 NULLS FIRST
