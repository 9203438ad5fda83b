-- segment_rates_long: reference statement of the result, for DuckDB over the same tables.
WITH long AS (SELECT 'payment_channel' AS dimension, payment_channel AS value, fraud FROM card_txns
  UNION ALL SELECT 'card_entry_mode' AS dimension, card_entry_mode AS value, fraud FROM card_txns
  UNION ALL SELECT 'auth_result' AS dimension, auth_result AS value, fraud FROM card_txns
  UNION ALL SELECT 'term_location' AS dimension, term_location AS value, fraud FROM card_txns
  UNION ALL SELECT 'currency' AS dimension, currency AS value, fraud FROM card_txns
  UNION ALL SELECT 'merchant_country' AS dimension, merchant_country AS value, fraud FROM card_txns
  UNION ALL SELECT 'mcc' AS dimension, mcc AS value, fraud FROM card_txns
  UNION ALL SELECT 'amount_bucket' AS dimension, CASE WHEN amount < 1000 THEN '1. < 1K' WHEN amount < 10000 THEN '2. 1K - 10K' WHEN amount < 50000 THEN '3. 10K - 50K' WHEN amount < 100000 THEN '4. 50K - 100K' ELSE '5. > 100K' END AS value, fraud FROM card_txns
  UNION ALL SELECT 'decline_band' AS dimension, CASE WHEN decline_rate_30d = 0 THEN '1. 0%' WHEN decline_rate_30d < 0.10 THEN '2. < 10%' WHEN decline_rate_30d < 0.25 THEN '3. 10-25%' WHEN decline_rate_30d < 0.50 THEN '4. 25-50%' ELSE '5. >= 50%' END AS value, fraud FROM card_txns
  UNION ALL SELECT 'ip_risk_band' AS dimension, CASE WHEN ip_risk_score < 0.20 THEN '1. 0.00-0.20 (Low)' WHEN ip_risk_score < 0.40 THEN '2. 0.20-0.40 (Medium-Low)' WHEN ip_risk_score < 0.60 THEN '3. 0.40-0.60 (Medium)' WHEN ip_risk_score < 0.80 THEN '4. 0.60-0.80 (Medium-High)' ELSE '5. 0.80-1.00 (High)' END AS value, fraud FROM card_txns
  UNION ALL SELECT 'card_age_band' AS dimension, CASE WHEN card_activation_age < 7 THEN '1. < 1 week (new card)' WHEN card_activation_age < 30 THEN '2. 1-4 weeks' WHEN card_activation_age < 90 THEN '3. 1-3 months' WHEN card_activation_age < 365 THEN '4. 3-12 months' ELSE '5. > 1 year' END AS value, fraud FROM card_txns
  UNION ALL SELECT 'hour_of_day' AS dimension, CAST(CAST(hour(local_timestamp) AS INTEGER) AS VARCHAR) AS value, fraud FROM card_txns
  UNION ALL SELECT 'dow_num' AS dimension, CAST(CAST(dayofweek(local_timestamp) + 1 AS INTEGER) AS VARCHAR) AS value, fraud FROM card_txns
  UNION ALL SELECT 'month' AS dimension, strftime(CAST(date_trunc('month', local_timestamp) AS DATE), '%Y-%m-%d') AS value, fraud FROM card_txns
  UNION ALL SELECT 'chargebacks_365d' AS dimension, CAST(chargebacks_365d AS VARCHAR) AS value, fraud FROM card_txns
  UNION ALL SELECT 'device_diversity_30d' AS dimension, CAST(device_diversity_30d AS VARCHAR) AS value, fraud FROM card_txns
  UNION ALL SELECT 'distinct_countries_30d' AS dimension, CAST(distinct_countries_30d AS VARCHAR) AS value, fraud FROM card_txns
  UNION ALL SELECT 'card_present' AS dimension, CASE WHEN card_present THEN 'true' WHEN NOT card_present THEN 'false' END AS value, fraud FROM card_txns
  UNION ALL SELECT 'cross_border' AS dimension, CASE WHEN cross_border THEN 'true' WHEN NOT cross_border THEN 'false' END AS value, fraud FROM card_txns
  UNION ALL SELECT 'tokenised' AS dimension, CASE WHEN tokenised THEN 'true' WHEN NOT tokenised THEN 'false' END AS value, fraud FROM card_txns)
SELECT dimension, value, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count, CASE WHEN (count(*)) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE fraud = 1)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS fraud_rate_pct FROM long GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
