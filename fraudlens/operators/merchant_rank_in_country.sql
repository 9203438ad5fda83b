-- merchant_rank_in_country: reference statement of the result, for DuckDB over the same tables.
WITH p AS (SELECT merchant_country, merchant_id, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct FROM card_txns GROUP BY 1, 2 HAVING count(*) > 30)
SELECT *, CAST(rank() OVER (PARTITION BY merchant_country ORDER BY fraud_rate_pct DESC) AS BIGINT) AS rank_in_country
FROM p ORDER BY merchant_country NULLS FIRST, rank_in_country, merchant_id NULLS FIRST LIMIT 50
