-- fraud_by_card_age: reference statement of the result, for DuckDB over the same tables.
SELECT card_age_band, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct
FROM (SELECT *, CASE WHEN card_activation_age < 7 THEN '1. < 1 week (new card)' WHEN card_activation_age < 30 THEN '2. 1-4 weeks' WHEN card_activation_age < 90 THEN '3. 1-3 months' WHEN card_activation_age < 365 THEN '4. 3-12 months' ELSE '5. > 1 year' END AS card_age_band FROM card_txns) t
GROUP BY card_age_band
ORDER BY card_age_band ASC NULLS FIRST
