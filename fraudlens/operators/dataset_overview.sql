-- dataset_overview: reference statement of the result, for DuckDB over the same tables.
SELECT count(*) AS total_transactions,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fraud = 1) END AS fraud_count,
  CASE WHEN count(*) > 0 THEN count(*) - count(*) FILTER (WHERE fraud = 1) END AS legit_count,
  CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM card_txns
