-- channel_auth_risk: reference statement of the result, for DuckDB over the same tables.
SELECT payment_channel, auth_result, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct, CASE WHEN (count(amount)) > 0 THEN CAST((CASE WHEN (CAST(sum(amount) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) * 100 + (count(amount)) * 100) // (2 * (count(amount)) * 100)) AS DOUBLE) / 100 END AS avg_amount
FROM card_txns
GROUP BY payment_channel, auth_result
HAVING count(*) > 50
ORDER BY fraud_rate_pct DESC NULLS LAST, payment_channel ASC NULLS FIRST, auth_result ASC NULLS FIRST
LIMIT 20
