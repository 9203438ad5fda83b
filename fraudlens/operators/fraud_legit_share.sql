-- fraud_legit_share: reference statement of the result, for DuckDB over the same tables.
SELECT fraud, txn_count, CASE WHEN (sum(txn_count) OVER ()) > 0 THEN CAST((20000 * (txn_count) + (sum(txn_count) OVER ())) // (2 * (sum(txn_count) OVER ())) AS DOUBLE) / 100 END AS share_pct
FROM (SELECT fraud, count(*) AS txn_count FROM card_txns GROUP BY fraud) t ORDER BY fraud NULLS FIRST
