-- device_risk_profile: reference statement of the result, for DuckDB over the same tables.
WITH hits_scored AS (
  SELECT t.txn_id, r.signal, r.seq, r.points
  FROM card_txns t JOIN risk_rules r ON r.rule_set = 'script'
  WHERE coalesce(CASE r.op
      WHEN 'is_false' THEN CASE r.feature WHEN 'cross_border' THEN t.cross_border WHEN 'card_present' THEN t.card_present WHEN 'tokenised' THEN t.tokenised END = false
      WHEN 'ge' THEN CASE r.feature WHEN 'ip_risk_score' THEN CAST(t.ip_risk_score AS DECIMAL(38,10)) WHEN 'decline_rate_30d' THEN CAST(t.decline_rate_30d AS DECIMAL(38,10)) WHEN 'chargebacks_365d' THEN CAST(t.chargebacks_365d AS DECIMAL(38,10)) WHEN 'card_activation_age' THEN CAST(t.card_activation_age AS DECIMAL(38,10)) WHEN 'device_diversity_30d' THEN CAST(t.device_diversity_30d AS DECIMAL(38,10)) WHEN 'distinct_countries_30d' THEN CAST(t.distinct_countries_30d AS DECIMAL(38,10)) WHEN 'night_ratio_30d' THEN CAST(t.night_ratio_30d AS DECIMAL(38,10)) WHEN 'credit_util_today' THEN CAST(t.credit_util_today AS DECIMAL(38,10)) WHEN 'amount' THEN CAST(t.amount AS DECIMAL(38,10)) WHEN 'online_share_7d' THEN CAST(t.online_share_7d AS DECIMAL(38,10)) WHEN 'mcc_entropy_30d' THEN CAST(t.mcc_entropy_30d AS DECIMAL(38,10)) WHEN 'days_since_last_txn' THEN CAST(t.days_since_last_txn AS DECIMAL(38,10)) WHEN 'txn_count_recent' THEN CAST(t.txn_count_recent AS DECIMAL(38,10)) WHEN 'txn_count_total' THEN CAST(t.txn_count_total AS DECIMAL(38,10)) WHEN 'distinct_merchants_7d' THEN CAST(t.distinct_merchants_7d AS DECIMAL(38,10)) WHEN 'mean_amount_30d' THEN CAST(t.mean_amount_30d AS DECIMAL(38,10)) WHEN 'std_amount_30d' THEN CAST(t.std_amount_30d AS DECIMAL(38,10)) WHEN 'max_amount_30d' THEN CAST(t.max_amount_30d AS DECIMAL(38,10)) WHEN 'spending_trend' THEN CAST(t.spending_trend AS DECIMAL(38,10)) END >= r.threshold
      WHEN 'lt' THEN CASE r.feature WHEN 'ip_risk_score' THEN CAST(t.ip_risk_score AS DECIMAL(38,10)) WHEN 'decline_rate_30d' THEN CAST(t.decline_rate_30d AS DECIMAL(38,10)) WHEN 'chargebacks_365d' THEN CAST(t.chargebacks_365d AS DECIMAL(38,10)) WHEN 'card_activation_age' THEN CAST(t.card_activation_age AS DECIMAL(38,10)) WHEN 'device_diversity_30d' THEN CAST(t.device_diversity_30d AS DECIMAL(38,10)) WHEN 'distinct_countries_30d' THEN CAST(t.distinct_countries_30d AS DECIMAL(38,10)) WHEN 'night_ratio_30d' THEN CAST(t.night_ratio_30d AS DECIMAL(38,10)) WHEN 'credit_util_today' THEN CAST(t.credit_util_today AS DECIMAL(38,10)) WHEN 'amount' THEN CAST(t.amount AS DECIMAL(38,10)) WHEN 'online_share_7d' THEN CAST(t.online_share_7d AS DECIMAL(38,10)) WHEN 'mcc_entropy_30d' THEN CAST(t.mcc_entropy_30d AS DECIMAL(38,10)) WHEN 'days_since_last_txn' THEN CAST(t.days_since_last_txn AS DECIMAL(38,10)) WHEN 'txn_count_recent' THEN CAST(t.txn_count_recent AS DECIMAL(38,10)) WHEN 'txn_count_total' THEN CAST(t.txn_count_total AS DECIMAL(38,10)) WHEN 'distinct_merchants_7d' THEN CAST(t.distinct_merchants_7d AS DECIMAL(38,10)) WHEN 'mean_amount_30d' THEN CAST(t.mean_amount_30d AS DECIMAL(38,10)) WHEN 'std_amount_30d' THEN CAST(t.std_amount_30d AS DECIMAL(38,10)) WHEN 'max_amount_30d' THEN CAST(t.max_amount_30d AS DECIMAL(38,10)) WHEN 'spending_trend' THEN CAST(t.spending_trend AS DECIMAL(38,10)) END < r.threshold
      WHEN 'eq' THEN CASE r.feature WHEN 'ip_risk_score' THEN CAST(t.ip_risk_score AS DECIMAL(38,10)) WHEN 'decline_rate_30d' THEN CAST(t.decline_rate_30d AS DECIMAL(38,10)) WHEN 'chargebacks_365d' THEN CAST(t.chargebacks_365d AS DECIMAL(38,10)) WHEN 'card_activation_age' THEN CAST(t.card_activation_age AS DECIMAL(38,10)) WHEN 'device_diversity_30d' THEN CAST(t.device_diversity_30d AS DECIMAL(38,10)) WHEN 'distinct_countries_30d' THEN CAST(t.distinct_countries_30d AS DECIMAL(38,10)) WHEN 'night_ratio_30d' THEN CAST(t.night_ratio_30d AS DECIMAL(38,10)) WHEN 'credit_util_today' THEN CAST(t.credit_util_today AS DECIMAL(38,10)) WHEN 'amount' THEN CAST(t.amount AS DECIMAL(38,10)) WHEN 'online_share_7d' THEN CAST(t.online_share_7d AS DECIMAL(38,10)) WHEN 'mcc_entropy_30d' THEN CAST(t.mcc_entropy_30d AS DECIMAL(38,10)) WHEN 'days_since_last_txn' THEN CAST(t.days_since_last_txn AS DECIMAL(38,10)) WHEN 'txn_count_recent' THEN CAST(t.txn_count_recent AS DECIMAL(38,10)) WHEN 'txn_count_total' THEN CAST(t.txn_count_total AS DECIMAL(38,10)) WHEN 'distinct_merchants_7d' THEN CAST(t.distinct_merchants_7d AS DECIMAL(38,10)) WHEN 'mean_amount_30d' THEN CAST(t.mean_amount_30d AS DECIMAL(38,10)) WHEN 'std_amount_30d' THEN CAST(t.std_amount_30d AS DECIMAL(38,10)) WHEN 'max_amount_30d' THEN CAST(t.max_amount_30d AS DECIMAL(38,10)) WHEN 'spending_trend' THEN CAST(t.spending_trend AS DECIMAL(38,10)) END = r.threshold
      WHEN 'in' THEN list_contains(r.match_values, CASE r.feature WHEN 'auth_result' THEN t.auth_result WHEN 'payment_channel' THEN t.payment_channel WHEN 'card_entry_mode' THEN t.card_entry_mode WHEN 'currency' THEN t.currency WHEN 'merchant_country' THEN t.merchant_country WHEN 'mcc' THEN t.mcc WHEN 'term_location' THEN t.term_location WHEN 'pin_verif_method' THEN t.pin_verif_method WHEN 'auth_characteristics' THEN t.auth_characteristics WHEN 'message_type' THEN t.message_type WHEN 'recurring_flag' THEN t.recurring_flag WHEN 'device_id' THEN t.device_id WHEN 'merchant_id' THEN t.merchant_id END)
      WHEN 'contains' THEN len(list_filter(r.match_values, lambda m: contains(CASE r.feature WHEN 'auth_result' THEN t.auth_result WHEN 'payment_channel' THEN t.payment_channel WHEN 'card_entry_mode' THEN t.card_entry_mode WHEN 'currency' THEN t.currency WHEN 'merchant_country' THEN t.merchant_country WHEN 'mcc' THEN t.mcc WHEN 'term_location' THEN t.term_location WHEN 'pin_verif_method' THEN t.pin_verif_method WHEN 'auth_characteristics' THEN t.auth_characteristics WHEN 'message_type' THEN t.message_type WHEN 'recurring_flag' THEN t.recurring_flag WHEN 'device_id' THEN t.device_id WHEN 'merchant_id' THEN t.merchant_id END, m))) > 0
      WHEN 'above_mean_plus_k_std' THEN t.amount > t.mean_amount_30d + r.threshold * t.std_amount_30d
    END, false)),
sig_scored AS (SELECT txn_id, signal, arg_min(points, seq) AS pts FROM hits_scored GROUP BY txn_id, signal),
tot_scored AS (SELECT t.txn_id, CAST(coalesce(sum(s.pts), 0) AS INTEGER) AS total_risk_score
  FROM card_txns t LEFT JOIN sig_scored s ON s.txn_id = t.txn_id GROUP BY t.txn_id),
scored AS (SELECT t.*, x.total_risk_score,
  (SELECT tier FROM risk_tiers k WHERE k.rule_set = 'script' AND k.min_score <= x.total_risk_score ORDER BY k.min_score DESC LIMIT 1) AS risk_tier
  FROM card_txns t JOIN tot_scored x ON x.txn_id = t.txn_id)
SELECT device_id, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, count(DISTINCT merchant_id) AS distinct_merchants,
  min(local_timestamp) AS first_seen, max(local_timestamp) AS last_seen, max(total_risk_score) AS max_risk_score
FROM scored WHERE device_id IS NOT NULL GROUP BY device_id ORDER BY device_id
