-- auth_result_heatmap: reference statement of the result, for DuckDB over the same tables.
SELECT auth_result, CASE WHEN (count(*) FILTER (WHERE payment_channel = 'POS')) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE payment_channel = 'POS' AND fraud = 1)) + (count(*) FILTER (WHERE payment_channel = 'POS'))) // (2 * (count(*) FILTER (WHERE payment_channel = 'POS'))) AS DOUBLE) / 100 END AS rate_pos, CASE WHEN (count(*) FILTER (WHERE payment_channel = 'ATM')) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE payment_channel = 'ATM' AND fraud = 1)) + (count(*) FILTER (WHERE payment_channel = 'ATM'))) // (2 * (count(*) FILTER (WHERE payment_channel = 'ATM'))) AS DOUBLE) / 100 END AS rate_atm, CASE WHEN (count(*) FILTER (WHERE payment_channel = 'Mobile App')) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE payment_channel = 'Mobile App' AND fraud = 1)) + (count(*) FILTER (WHERE payment_channel = 'Mobile App'))) // (2 * (count(*) FILTER (WHERE payment_channel = 'Mobile App'))) AS DOUBLE) / 100 END AS rate_mobile_app, CASE WHEN (count(*) FILTER (WHERE payment_channel = 'Web Browser')) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE payment_channel = 'Web Browser' AND fraud = 1)) + (count(*) FILTER (WHERE payment_channel = 'Web Browser'))) // (2 * (count(*) FILTER (WHERE payment_channel = 'Web Browser'))) AS DOUBLE) / 100 END AS rate_web_browser, CASE WHEN (count(*) FILTER (WHERE payment_channel = 'Smartwatch')) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE payment_channel = 'Smartwatch' AND fraud = 1)) + (count(*) FILTER (WHERE payment_channel = 'Smartwatch'))) // (2 * (count(*) FILTER (WHERE payment_channel = 'Smartwatch'))) AS DOUBLE) / 100 END AS rate_smartwatch, CASE WHEN (count(*) FILTER (WHERE payment_channel = 'IVR')) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE payment_channel = 'IVR' AND fraud = 1)) + (count(*) FILTER (WHERE payment_channel = 'IVR'))) // (2 * (count(*) FILTER (WHERE payment_channel = 'IVR'))) AS DOUBLE) / 100 END AS rate_ivr, CASE WHEN (count(*) FILTER (WHERE payment_channel = 'API')) > 0 THEN CAST((20000 * (count(*) FILTER (WHERE payment_channel = 'API' AND fraud = 1)) + (count(*) FILTER (WHERE payment_channel = 'API'))) // (2 * (count(*) FILTER (WHERE payment_channel = 'API'))) AS DOUBLE) / 100 END AS rate_api
FROM card_txns GROUP BY auth_result ORDER BY auth_result NULLS FIRST
