-- fraud_amount_rank_in_channel: reference statement of the result, for DuckDB over the same tables.
WITH f AS (SELECT txn_id, payment_channel, amount, fraud FROM card_txns WHERE fraud = 1),
r AS (SELECT *, count(*) OVER (PARTITION BY payment_channel) AS n,
        CASE WHEN amount IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY payment_channel ORDER BY amount NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          - count(*) OVER (PARTITION BY payment_channel, amount) END AS smaller,
        CASE WHEN (count(amount) OVER (PARTITION BY payment_channel)) > 0 THEN CAST((CASE WHEN (CAST(sum(amount) OVER (PARTITION BY payment_channel) * 100 AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(amount) OVER (PARTITION BY payment_channel) * 100 AS HUGEINT)) * 100 + (count(amount) OVER (PARTITION BY payment_channel)) * 100) // (2 * (count(amount) OVER (PARTITION BY payment_channel)) * 100)) AS DOUBLE) / 100 END AS channel_avg_amount
      FROM f)
SELECT txn_id, payment_channel, amount, fraud,
  CASE WHEN n = 1 THEN 0.0 ELSE CASE WHEN (n - 1) > 0 THEN CAST((CASE WHEN (100 * smaller) < 0 THEN -1 ELSE 1 END) * ((2 * abs(100 * smaller) * 10 + (n - 1) * 1) // (2 * (n - 1) * 1)) AS DOUBLE) / 10 END END AS amount_pct_rank_in_channel, channel_avg_amount
FROM r ORDER BY amount_pct_rank_in_channel DESC, amount DESC NULLS LAST, txn_id LIMIT 50
