-- fraud_by_weekday: reference statement of the result, for DuckDB over the same tables.
SELECT CASE dow_num WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END AS day_of_week, dow_num, txn_count, fraud_count, fraud_rate_pct FROM (
SELECT dow_num, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM (SELECT *, CAST(dayofweek(local_timestamp) + 1 AS INTEGER) AS dow_num FROM card_txns) t
GROUP BY dow_num
ORDER BY dow_num ASC NULLS FIRST
) s
