-- exposure_pareto_merchants: reference statement of the result, for DuckDB over the same tables.
WITH m AS (SELECT merchant_id, sum(amount) FILTER (WHERE fraud = 1) AS e FROM card_txns GROUP BY merchant_id HAVING sum(amount) FILTER (WHERE fraud = 1) > 0),
r AS (SELECT merchant_id, e, row_number() OVER (ORDER BY e DESC, merchant_id NULLS FIRST) AS exposure_rank,
        CAST(sum(e) OVER (ORDER BY e DESC, merchant_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS run,
        CAST(sum(e) OVER () * 100 AS HUGEINT) AS tot FROM m)
SELECT merchant_id, CAST(e AS DOUBLE) AS fraud_exposure, CAST(exposure_rank AS BIGINT) AS exposure_rank,
  CASE WHEN (tot) > 0 THEN CAST((CASE WHEN (100 * run) < 0 THEN -1 ELSE 1 END) * ((2 * abs(100 * run) * 100 + (tot) * 1) // (2 * (tot) * 1)) AS DOUBLE) / 100 END AS cumulative_share_pct
FROM r ORDER BY exposure_rank
