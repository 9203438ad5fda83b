-- fraud_by_boolean_feature: reference statement of the result, for DuckDB over the same tables.
WITH long AS (
  SELECT 'card_present' AS feature, card_present AS raw, fraud FROM card_txns
  UNION ALL SELECT 'cross_border', cross_border, fraud FROM card_txns
  UNION ALL SELECT 'tokenised', tokenised, fraud FROM card_txns)
SELECT feature, CASE WHEN raw THEN 'true' ELSE 'false' END AS value, count(*) AS txn_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM long GROUP BY feature, raw ORDER BY feature, value, raw NULLS FIRST
