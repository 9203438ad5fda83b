-- Series of each device's requests in which none comes more than 30 minutes after the one before.
WITH auths AS (
    SELECT DISTINCT ON (auth_id) * FROM card_auths
),
paused AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY device_id ORDER BY requested_at) + INTERVAL 30 MINUTES AS is_new
    FROM auths
    WHERE device_id IS NOT NULL AND requested_at <= received_at AND requested_at >= received_at - INTERVAL 72 HOURS
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY device_id ORDER BY requested_at) AS session_number
    FROM paused
)
SELECT device_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS auth_count,
       count(*) FILTER (NOT approved) AS declined_count, count(DISTINCT card_id) AS distinct_cards
FROM numbered
GROUP BY device_id, session_number
