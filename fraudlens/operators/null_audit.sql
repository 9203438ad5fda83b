-- null_audit: reference statement of the result, for DuckDB over the same tables.
SELECT count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE currency IS NULL) AS null_currency,
  count(*) FILTER (WHERE local_timestamp IS NULL) AS null_timestamp, count(*) FILTER (WHERE payment_channel IS NULL) AS null_channel,
  count(*) FILTER (WHERE ip_risk_score IS NULL) AS null_ip_risk, count(*) FILTER (WHERE fraud IS NULL) AS null_fraud
FROM card_txns
