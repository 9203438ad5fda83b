-- fraud_by_hour: reference statement of the result, for DuckDB over the same tables.
SELECT hour_of_day, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM (SELECT *, CAST(hour(local_timestamp) AS INTEGER) AS hour_of_day FROM card_txns) t
GROUP BY hour_of_day
ORDER BY hour_of_day ASC NULLS FIRST
