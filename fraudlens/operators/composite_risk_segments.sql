-- composite_risk_segments: reference statement of the result, for DuckDB over the same tables.
SELECT cross_border, card_present, auth_result, card_entry_mode, ip_risk_tier, decline_tier, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct, CAST(coalesce(sum(amount) FILTER (WHERE fraud = 1), 0) AS DOUBLE) AS total_fraud_exposure
FROM (SELECT *, CASE WHEN ip_risk_score >= 0.6 THEN 'HIGH' ELSE 'LOW-MED' END AS ip_risk_tier, CASE WHEN decline_rate_30d >= 0.25 THEN 'HIGH' ELSE 'NORMAL' END AS decline_tier FROM card_txns) t
GROUP BY cross_border, card_present, auth_result, card_entry_mode, ip_risk_tier, decline_tier
HAVING count(*) > 20
ORDER BY fraud_rate_pct DESC NULLS LAST, cross_border ASC NULLS FIRST, card_present ASC NULLS FIRST, auth_result ASC NULLS FIRST, card_entry_mode ASC NULLS FIRST, ip_risk_tier ASC NULLS FIRST, decline_tier ASC NULLS FIRST
LIMIT 25
