-- daily_channel_kpis: reference statement of the result, for DuckDB over the same tables.
SELECT CAST(local_timestamp AS DATE) AS txn_date, payment_channel, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count,
  CAST(coalesce(sum(amount), 0) AS DOUBLE) AS volume, CAST(coalesce(sum(amount) FILTER (WHERE fraud = 1), 0) AS DOUBLE) AS fraud_exposure
FROM card_txns GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
