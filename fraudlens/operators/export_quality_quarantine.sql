-- export_quality_quarantine: reference statement of the result, for DuckDB over the same tables.
WITH t AS (SELECT export_file, exported_at, nullif(trim(device_id), '') AS device_id,
    nullif(trim(merchant_id), '') AS merchant_id, fraud AS raw_fraud, nullif(trim(currency), '') AS currency, nullif(trim(payment_channel), '') AS payment_channel,
    TRY_CAST(amount AS DECIMAL(18,2)) AS t_amount, local_timestamp, TRY_CAST(fraud AS INTEGER) AS t_fraud, TRY_CAST(TRY_CAST(nullif(regexp_extract(ip_risk, '[''"]score[''"]\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)\s*[,}]', 1), '') AS DOUBLE) AS DECIMAL(10,4)) AS t_ip FROM txn_export),
r AS (SELECT *, list_filter([CASE WHEN t_amount IS NULL THEN 'null_amount' END, CASE WHEN t_amount < 0 THEN 'negative_amount' END,
      CASE WHEN currency IS NULL THEN 'null_currency' END, CASE WHEN local_timestamp IS NULL THEN 'null_timestamp' END,
      CASE WHEN payment_channel IS NULL THEN 'null_channel' END, CASE WHEN t_ip IS NULL THEN 'null_ip_risk' END,
      CASE WHEN t_fraud IS NULL THEN 'null_fraud' END, CASE WHEN t_fraud NOT IN (0, 1) THEN 'bad_fraud' END], lambda x: x IS NOT NULL) AS reasons FROM t)
SELECT export_file, exported_at, device_id, merchant_id, t_amount AS amount, local_timestamp, raw_fraud AS fraud, reasons
FROM r WHERE len(reasons) > 0
