-- fraud_segment_search: reference statement of the result, for DuckDB over the same tables.
WITH conditions AS (
    SELECT txn_id, fraud, unnest(range(1, 12)) AS trait, unnest([
        'payment_channel=' || payment_channel,
        'card_entry_mode=' || card_entry_mode,
        'auth_result=' || auth_result,
        'term_location=' || term_location,
        'cross_border=' || cross_border,
        'card_present=' || card_present,
        'tokenised=' || tokenised,
        'amount_bucket=' || CASE WHEN amount < 1000 THEN '1. < 1K' WHEN amount < 10000 THEN '2. 1K - 10K' WHEN amount < 50000 THEN '3. 10K - 50K' WHEN amount < 100000 THEN '4. 50K - 100K' ELSE '5. > 100K' END,
        'decline_band=' || CASE WHEN decline_rate_30d = 0 THEN '1. 0%' WHEN decline_rate_30d < 0.10 THEN '2. < 10%' WHEN decline_rate_30d < 0.25 THEN '3. 10-25%' WHEN decline_rate_30d < 0.50 THEN '4. 25-50%' ELSE '5. >= 50%' END,
        'ip_risk_band=' || CASE WHEN ip_risk_score < 0.20 THEN '1. 0.00-0.20 (Low)' WHEN ip_risk_score < 0.40 THEN '2. 0.20-0.40 (Medium-Low)' WHEN ip_risk_score < 0.60 THEN '3. 0.40-0.60 (Medium)' WHEN ip_risk_score < 0.80 THEN '4. 0.60-0.80 (Medium-High)' ELSE '5. 0.80-1.00 (High)' END,
        'card_age_band=' || CASE WHEN card_activation_age < 7 THEN '1. < 1 week (new card)' WHEN card_activation_age < 30 THEN '2. 1-4 weeks' WHEN card_activation_age < 90 THEN '3. 1-3 months' WHEN card_activation_age < 365 THEN '4. 3-12 months' ELSE '5. > 1 year' END
    ]) AS text
    FROM card_txns
),
known AS (SELECT * FROM conditions WHERE text IS NOT NULL),
picked AS (
    SELECT fraud, [text] AS parts FROM known
    UNION ALL
    SELECT a.fraud, [a.text, b.text] FROM known a JOIN known b ON a.txn_id = b.txn_id AND a.trait < b.trait
    UNION ALL
    SELECT a.fraud, [a.text, b.text, c.text] FROM known a JOIN known b ON a.txn_id = b.txn_id AND a.trait < b.trait
    JOIN known c ON a.txn_id = c.txn_id AND b.trait < c.trait
),
totals AS (SELECT count(*) AS all_rows, count(*) FILTER (WHERE fraud = 1) AS all_frauds FROM card_txns),
segments AS (
    SELECT parts, count(*) AS n, count(*) FILTER (WHERE fraud = 1) AS k
    FROM picked GROUP BY parts HAVING count(*) * 100 >= (SELECT all_rows FROM totals)
),
less_specific AS (
    SELECT parts, n, k, unnest([[parts[1]], [parts[2]], [parts[3]], [parts[1], parts[2]], [parts[1], parts[3]], [parts[2], parts[3]]]) AS part
    FROM segments
),
beaten AS (
    SELECT l.parts FROM less_specific l JOIN segments s ON l.part = s.parts AND l.part <> l.parts WHERE l.k * s.n <= s.k * l.n
)
SELECT array_to_string(parts, ' & ') AS segment, CAST(len(parts) AS INTEGER) AS conditions, n AS txn_count, k AS fraud_count,
    CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate_pct,
    CAST((200 * k * all_rows + n * all_frauds) // (2 * n * all_frauds) AS DOUBLE) / 100 AS lift
FROM segments, totals
WHERE k * all_rows > all_frauds * n AND parts NOT IN (SELECT parts FROM beaten)
