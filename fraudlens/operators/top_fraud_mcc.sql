-- top_fraud_mcc: reference statement of the result, for DuckDB over the same tables.
SELECT mcc, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct, CASE WHEN (count(mcc_entropy_30d)) > 0 THEN CAST((CASE WHEN (CAST(sum(mcc_entropy_30d) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(mcc_entropy_30d) * 10000 AS HUGEINT)) * 10000 + (count(mcc_entropy_30d)) * 10000) // (2 * (count(mcc_entropy_30d)) * 10000)) AS DOUBLE) / 10000 END AS avg_mcc_entropy, CAST(coalesce(sum(amount) FILTER (WHERE fraud = 1), 0) AS DOUBLE) AS total_fraud_amount
FROM card_txns
GROUP BY mcc
HAVING count(*) > 100
ORDER BY fraud_rate_pct DESC NULLS LAST, mcc ASC NULLS FIRST
LIMIT 20
