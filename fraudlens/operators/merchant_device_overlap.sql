-- Distinct devices per merchant in the third and the fourth quarter of 2024, and in both.
WITH used AS (
    SELECT merchant_id, device_id,
           bool_or(local_timestamp::DATE BETWEEN '2024-07-01' AND '2024-09-30') AS in_first,
           bool_or(local_timestamp::DATE BETWEEN '2024-10-01' AND '2024-12-31') AS in_second
    FROM card_txns
    WHERE merchant_id IS NOT NULL AND device_id IS NOT NULL AND local_timestamp::DATE BETWEEN '2024-07-01' AND '2024-12-31'
    GROUP BY ALL
)
SELECT merchant_id, count(*) FILTER (in_first) AS devices_first, count(*) FILTER (in_second) AS devices_second,
       count(*) FILTER (in_first AND in_second) AS devices_both
FROM used GROUP BY merchant_id
