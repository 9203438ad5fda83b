-- fraud_by_month: reference statement of the result, for DuckDB over the same tables.
SELECT month, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM (SELECT *, CAST(date_trunc('month', local_timestamp) AS DATE) AS month FROM card_txns) t
GROUP BY month
ORDER BY month ASC NULLS FIRST
