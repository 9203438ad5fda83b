-- extract_ip_risk: reference statement of the result, for DuckDB over the same tables.
SELECT export_file, ip_risk, TRY_CAST(TRY_CAST(nullif(regexp_extract(ip_risk, '[''"]score[''"]\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)\s*[,}]', 1), '') AS DOUBLE) AS DECIMAL(10,4)) AS ip_risk_score FROM txn_export
