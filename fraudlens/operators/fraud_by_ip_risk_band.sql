-- fraud_by_ip_risk_band: reference statement of the result, for DuckDB over the same tables.
SELECT ip_risk_band, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct, CASE WHEN (count(amount)) > 0 THEN CAST((CASE WHEN (CAST(sum(amount) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) * 100 + (count(amount)) * 100) // (2 * (count(amount)) * 100)) AS DOUBLE) / 100 END AS avg_amount
FROM (SELECT *, CASE WHEN ip_risk_score < 0.20 THEN '1. 0.00-0.20 (Low)' WHEN ip_risk_score < 0.40 THEN '2. 0.20-0.40 (Medium-Low)' WHEN ip_risk_score < 0.60 THEN '3. 0.40-0.60 (Medium)' WHEN ip_risk_score < 0.80 THEN '4. 0.60-0.80 (Medium-High)' ELSE '5. 0.80-1.00 (High)' END AS ip_risk_band FROM card_txns) t
GROUP BY ip_risk_band
ORDER BY ip_risk_band ASC NULLS FIRST
