-- export_file_report: reference statement of the result, for DuckDB over the same tables.
WITH d AS (SELECT *, count(*) AS copies FROM txn_export GROUP BY ALL),
t AS (SELECT export_file, exported_at, copies, nullif(trim(currency), '') AS currency, nullif(trim(payment_channel), '') AS payment_channel,
    TRY_CAST(amount AS DECIMAL(18,2)) AS t_amount, local_timestamp, TRY_CAST(fraud AS INTEGER) AS t_fraud, TRY_CAST(TRY_CAST(nullif(regexp_extract(ip_risk, '[''"]score[''"]\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)\s*[,}]', 1), '') AS DOUBLE) AS DECIMAL(10,4)) AS t_ip FROM d),
m AS (SELECT *, local_timestamp IS NOT NULL AND timezone('UTC', exported_at) - local_timestamp > INTERVAL 48 HOUR AS late,
        len(list_filter([CASE WHEN t_amount IS NULL THEN 'null_amount' END, CASE WHEN t_amount < 0 THEN 'negative_amount' END,
      CASE WHEN currency IS NULL THEN 'null_currency' END, CASE WHEN local_timestamp IS NULL THEN 'null_timestamp' END,
      CASE WHEN payment_channel IS NULL THEN 'null_channel' END, CASE WHEN t_ip IS NULL THEN 'null_ip_risk' END,
      CASE WHEN t_fraud IS NULL THEN 'null_fraud' END, CASE WHEN t_fraud NOT IN (0, 1) THEN 'bad_fraud' END], lambda x: x IS NOT NULL)) > 0 AS bad FROM t)
SELECT export_file, min(exported_at) AS exported_at, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(copies) FILTER (WHERE late), 0) AS BIGINT) AS late_rows,
  CAST(coalesce(sum(copies) FILTER (WHERE bad), 0) AS BIGINT) AS bad_rows
FROM m GROUP BY export_file ORDER BY exported_at, export_file
