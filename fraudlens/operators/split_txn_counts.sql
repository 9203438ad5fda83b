-- split_txn_counts: reference statement of the result, for DuckDB over the same tables.
SELECT export_file, txn_counts,
  CASE WHEN regexp_full_match(trim(txn_counts), '\(\s*(\d+)\s*,\s*(\d+)\s*\)') THEN TRY_CAST(regexp_extract(trim(txn_counts), '\(\s*(\d+)\s*,\s*(\d+)\s*\)', 1) AS INTEGER) END AS txn_count_recent,
  CASE WHEN regexp_full_match(trim(txn_counts), '\(\s*(\d+)\s*,\s*(\d+)\s*\)') THEN TRY_CAST(regexp_extract(trim(txn_counts), '\(\s*(\d+)\s*,\s*(\d+)\s*\)', 2) AS INTEGER) END AS txn_count_total
FROM txn_export
