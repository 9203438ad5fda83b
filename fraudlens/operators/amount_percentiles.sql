-- amount_percentiles: reference statement of the result, for DuckDB over the same tables.
WITH v AS (SELECT amount, row_number() OVER (ORDER BY amount) - 1 AS i, count(*) OVER () AS n FROM card_txns WHERE amount IS NOT NULL),
p AS (SELECT 'median_amount' AS name, CAST(0.5 AS DECIMAL(6,4)) AS p UNION ALL SELECT 'p95_amount', CAST(0.95 AS DECIMAL(6,4))),
pos AS (SELECT name, p * (n - 1) AS pos, CAST(floor(p * (n - 1)) AS BIGINT) AS lo, CAST(ceil(p * (n - 1)) AS BIGINT) AS hi FROM p, (SELECT DISTINCT n FROM v) nn),
r AS (SELECT name, CAST(vl.amount + (pos - lo) * (vh.amount - vl.amount) AS DOUBLE) AS value
      FROM pos JOIN v vl ON vl.i = pos.lo JOIN v vh ON vh.i = pos.hi)
SELECT max(value) FILTER (WHERE name = 'median_amount') AS median_amount, max(value) FILTER (WHERE name = 'p95_amount') AS p95_amount
FROM r GROUP BY ALL HAVING count(*) > 0
