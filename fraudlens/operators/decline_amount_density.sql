-- decline_amount_density: reference statement of the result, for DuckDB over the same tables.
SELECT decline_bin, amount_bucket, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM (SELECT *, CAST(floor(CAST(decline_rate_30d * 10000 AS BIGINT) / 500.0) * 0.05 AS DECIMAL(10,2)) AS decline_bin, CASE WHEN amount < 1000 THEN '1. < 1K' WHEN amount < 10000 THEN '2. 1K - 10K' WHEN amount < 50000 THEN '3. 10K - 50K' WHEN amount < 100000 THEN '4. 50K - 100K' ELSE '5. > 100K' END AS amount_bucket FROM card_txns) t
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
