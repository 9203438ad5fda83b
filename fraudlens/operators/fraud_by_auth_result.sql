-- fraud_by_auth_result: reference statement of the result, for DuckDB over the same tables.
SELECT auth_result, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM card_txns
GROUP BY auth_result
ORDER BY fraud_rate_pct DESC NULLS LAST, auth_result ASC NULLS FIRST
