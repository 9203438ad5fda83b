-- assign_txn_id: reference statement of the result, for DuckDB over the same tables.
SELECT row_number() OVER (ORDER BY exported_at NULLS FIRST, export_file NULLS FIRST, local_timestamp NULLS FIRST,
    device_id NULLS FIRST, amount NULLS FIRST) AS txn_id, export_file, local_timestamp, device_id, amount
FROM txn_export
