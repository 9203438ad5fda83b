-- merchant_category_drift: reference statement of the result, for DuckDB over the same tables.
WITH m AS (
  SELECT mcc, CAST(date_trunc('month', local_timestamp) AS DATE) AS month, count(*) AS txn_count, count(*) FILTER (WHERE fraud = 1) AS fraud_count
  FROM card_txns WHERE local_timestamp IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT cur.*, prev.txn_count AS prev_txn_count, prev.fraud_count AS prev_fraud_count,
    100 * (CAST(cur.fraud_count AS HUGEINT) * prev.txn_count - CAST(prev.fraud_count AS HUGEINT) * cur.txn_count) AS num,
    CAST(cur.txn_count AS HUGEINT) * prev.txn_count AS den
  FROM m cur LEFT JOIN m prev ON prev.mcc IS NOT DISTINCT FROM cur.mcc AND prev.month = cur.month - INTERVAL 1 MONTH
)
SELECT mcc, month, txn_count, fraud_count,
  CAST((20000 * fraud_count + txn_count) // (2 * txn_count) AS DOUBLE) / 100 AS fraud_rate_pct,
  prev_txn_count, prev_fraud_count,
  CASE WHEN prev_txn_count > 0 THEN CAST((20000 * prev_fraud_count + prev_txn_count) // (2 * prev_txn_count) AS DOUBLE) / 100 END AS prev_fraud_rate_pct,
  CASE WHEN den > 0 THEN CAST((CASE WHEN num < 0 THEN -1 ELSE 1 END) * ((2 * abs(num) * 100 + den) // (2 * den)) AS DOUBLE) / 100 END AS rate_change_pp
FROM p
ORDER BY abs(rate_change_pp) DESC NULLS LAST, mcc ASC NULLS FIRST, month ASC
