-- fraud_by_decline_band: reference statement of the result, for DuckDB over the same tables.
SELECT decline_band, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM (SELECT *, CASE WHEN decline_rate_30d = 0 THEN '1. 0%' WHEN decline_rate_30d < 0.10 THEN '2. < 10%' WHEN decline_rate_30d < 0.25 THEN '3. 10-25%' WHEN decline_rate_30d < 0.50 THEN '4. 25-50%' ELSE '5. >= 50%' END AS decline_band FROM card_txns) t
GROUP BY decline_band
ORDER BY decline_band ASC NULLS FIRST
