-- Hours in which a device's requests in one channel jump above five times its average over the 24 hours before.
WITH auths AS (
    SELECT DISTINCT ON (auth_id) * FROM card_auths
),
hourly AS (
    SELECT device_id, payment_channel, date_trunc('hour', requested_at) AS hour_start, count(*) AS txn_count
    FROM auths
    WHERE device_id IS NOT NULL AND requested_at <= received_at AND requested_at >= received_at - INTERVAL 6 HOURS
    GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(txn_count) OVER (PARTITION BY device_id, payment_channel ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS earlier
    FROM hourly
)
SELECT device_id, payment_channel, hour_start, txn_count, (20000 * earlier + 24) // 48 / 10000 AS trailing_avg
FROM compared
WHERE txn_count >= 5 AND 24 * txn_count > 5 * earlier
