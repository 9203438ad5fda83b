-- repeated_import_audit: reference statement of the result, for DuckDB over the same tables.
SELECT min(txn_id) AS first_txn_id, count(*) AS copies, list(txn_id ORDER BY txn_id) AS txn_ids
FROM card_txns GROUP BY device_id, merchant_id, mcc, amount, currency, local_timestamp, payment_channel, merchant_country, card_present, card_entry_mode, auth_result, tokenised, pin_verif_method, auth_characteristics, message_type, recurring_flag, cross_border, ip_risk_score, card_activation_age, mean_amount_30d, std_amount_30d, max_amount_30d, decline_rate_30d, night_ratio_30d, online_share_7d, device_diversity_30d, mcc_entropy_30d, txn_count_recent, txn_count_total, distinct_merchants_7d, chargebacks_365d, distinct_countries_30d, days_since_last_txn, credit_util_today, spending_trend, term_location, fraud HAVING count(*) > 1 ORDER BY first_txn_id
