-- top_fraud_merchants: reference statement of the result, for DuckDB over the same tables.
SELECT merchant_id, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct, CAST(coalesce(sum(amount) FILTER (WHERE fraud = 1), 0) AS DOUBLE) AS total_fraud_amount
FROM card_txns
GROUP BY merchant_id
HAVING count(*) FILTER (WHERE fraud = 1) > 0
ORDER BY total_fraud_amount DESC, merchant_id ASC NULLS FIRST
LIMIT 20
