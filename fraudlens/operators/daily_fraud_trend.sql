-- daily_fraud_trend: reference statement of the result, for DuckDB over the same tables.
WITH d AS (SELECT CAST(local_timestamp AS DATE) AS txn_date, count(*) AS daily_txns, count(*) FILTER (WHERE fraud = 1) AS daily_fraud FROM card_txns GROUP BY 1)
SELECT txn_date, daily_txns, daily_fraud,
  CAST(sum(daily_fraud) OVER (ORDER BY txn_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_fraud,
  CASE WHEN (count(*) OVER w) > 0 THEN CAST((CASE WHEN (CAST(sum(daily_fraud) OVER w AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(daily_fraud) OVER w AS HUGEINT)) * 100 + (count(*) OVER w) * 1) // (2 * (count(*) OVER w) * 1)) AS DOUBLE) / 100 END AS fraud_7d_moving_avg
FROM d WINDOW w AS (ORDER BY txn_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY txn_date NULLS FIRST
