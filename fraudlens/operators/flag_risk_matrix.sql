-- flag_risk_matrix: reference statement of the result, for DuckDB over the same tables.
SELECT cross_border, card_present, tokenised, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct, CASE WHEN (count(amount)) > 0 THEN CAST((CASE WHEN (CAST(sum(amount) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) * 100 + (count(amount)) * 100) // (2 * (count(amount)) * 100)) AS DOUBLE) / 100 END AS avg_amount, CASE WHEN (count(ip_risk_score)) > 0 THEN CAST((CASE WHEN (CAST(sum(ip_risk_score) * 10000 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(ip_risk_score) * 10000 AS HUGEINT)) * 10000 + (count(ip_risk_score)) * 10000) // (2 * (count(ip_risk_score)) * 10000)) AS DOUBLE) / 10000 END AS avg_ip_risk
FROM card_txns
GROUP BY cross_border, card_present, tokenised
ORDER BY fraud_rate_pct DESC NULLS LAST, cross_border ASC NULLS FIRST, card_present ASC NULLS FIRST, tokenised ASC NULLS FIRST
