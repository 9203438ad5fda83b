-- merge_repeated_transactions: reference statement of the result, for DuckDB over the same tables.
SELECT min(txn_id) AS txn_id,
    device_id,
    merchant_id,
    arg_min(mcc, txn_id) FILTER (WHERE mcc IS NOT NULL) AS mcc,
    amount,
    arg_min(currency, txn_id) FILTER (WHERE currency IS NOT NULL) AS currency,
    local_timestamp,
    arg_min(payment_channel, txn_id) FILTER (WHERE payment_channel IS NOT NULL) AS payment_channel,
    arg_min(merchant_country, txn_id) FILTER (WHERE merchant_country IS NOT NULL) AS merchant_country,
    arg_min(card_present, txn_id) FILTER (WHERE card_present IS NOT NULL) AS card_present,
    arg_min(card_entry_mode, txn_id) FILTER (WHERE card_entry_mode IS NOT NULL) AS card_entry_mode,
    arg_min(auth_result, txn_id) FILTER (WHERE auth_result IS NOT NULL) AS auth_result,
    arg_min(tokenised, txn_id) FILTER (WHERE tokenised IS NOT NULL) AS tokenised,
    arg_min(pin_verif_method, txn_id) FILTER (WHERE pin_verif_method IS NOT NULL) AS pin_verif_method,
    arg_min(auth_characteristics, txn_id) FILTER (WHERE auth_characteristics IS NOT NULL) AS auth_characteristics,
    arg_min(message_type, txn_id) FILTER (WHERE message_type IS NOT NULL) AS message_type,
    arg_min(recurring_flag, txn_id) FILTER (WHERE recurring_flag IS NOT NULL) AS recurring_flag,
    arg_min(cross_border, txn_id) FILTER (WHERE cross_border IS NOT NULL) AS cross_border,
    arg_min(ip_risk_score, txn_id) FILTER (WHERE ip_risk_score IS NOT NULL) AS ip_risk_score,
    arg_min(card_activation_age, txn_id) FILTER (WHERE card_activation_age IS NOT NULL) AS card_activation_age,
    arg_min(mean_amount_30d, txn_id) FILTER (WHERE mean_amount_30d IS NOT NULL) AS mean_amount_30d,
    arg_min(std_amount_30d, txn_id) FILTER (WHERE std_amount_30d IS NOT NULL) AS std_amount_30d,
    arg_min(max_amount_30d, txn_id) FILTER (WHERE max_amount_30d IS NOT NULL) AS max_amount_30d,
    arg_min(decline_rate_30d, txn_id) FILTER (WHERE decline_rate_30d IS NOT NULL) AS decline_rate_30d,
    arg_min(night_ratio_30d, txn_id) FILTER (WHERE night_ratio_30d IS NOT NULL) AS night_ratio_30d,
    arg_min(online_share_7d, txn_id) FILTER (WHERE online_share_7d IS NOT NULL) AS online_share_7d,
    arg_min(device_diversity_30d, txn_id) FILTER (WHERE device_diversity_30d IS NOT NULL) AS device_diversity_30d,
    arg_min(mcc_entropy_30d, txn_id) FILTER (WHERE mcc_entropy_30d IS NOT NULL) AS mcc_entropy_30d,
    arg_min(txn_count_recent, txn_id) FILTER (WHERE txn_count_recent IS NOT NULL) AS txn_count_recent,
    arg_min(txn_count_total, txn_id) FILTER (WHERE txn_count_total IS NOT NULL) AS txn_count_total,
    arg_min(distinct_merchants_7d, txn_id) FILTER (WHERE distinct_merchants_7d IS NOT NULL) AS distinct_merchants_7d,
    arg_min(chargebacks_365d, txn_id) FILTER (WHERE chargebacks_365d IS NOT NULL) AS chargebacks_365d,
    arg_min(distinct_countries_30d, txn_id) FILTER (WHERE distinct_countries_30d IS NOT NULL) AS distinct_countries_30d,
    arg_min(days_since_last_txn, txn_id) FILTER (WHERE days_since_last_txn IS NOT NULL) AS days_since_last_txn,
    arg_min(credit_util_today, txn_id) FILTER (WHERE credit_util_today IS NOT NULL) AS credit_util_today,
    arg_min(spending_trend, txn_id) FILTER (WHERE spending_trend IS NOT NULL) AS spending_trend,
    arg_min(term_location, txn_id) FILTER (WHERE term_location IS NOT NULL) AS term_location,
    arg_min(fraud, txn_id) FILTER (WHERE fraud IS NOT NULL) AS fraud,
    count(*) AS copies
FROM card_txns
GROUP BY device_id, merchant_id, amount, local_timestamp,
    CASE WHEN device_id IS NULL OR merchant_id IS NULL OR amount IS NULL OR local_timestamp IS NULL THEN txn_id END
