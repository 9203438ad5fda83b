-- Statistics over each card's requests of the 30 (merchants: 7) days before a request, requests at the same instant left out.
WITH auths AS (
    SELECT DISTINCT ON (auth_id) * FROM card_auths
)
SELECT auth_id,
       card_id,
       CAST((2 * sum(CAST(amount * 100 AS HUGEINT)) OVER month_before + count(amount) OVER month_before)
            // nullif(2 * count(amount) OVER month_before, 0) / 100 AS DECIMAL(18, 2)) AS mean_amount_30d,
       CAST(round(stddev_samp(amount) OVER month_before, 2) AS DECIMAL(18, 2)) AS std_amount_30d,
       max(amount) OVER month_before AS max_amount_30d,
       CAST((20000 * count(*) FILTER (NOT approved) OVER month_before + count(approved) OVER month_before)
            // nullif(2 * count(approved) OVER month_before, 0) / 10000 AS DECIMAL(10, 4)) AS decline_rate_30d,
       CAST(count(DISTINCT device_id) OVER month_before AS INTEGER) AS device_diversity_30d,
       CASE WHEN count(mcc) OVER month_before > 0
            THEN CAST(round(entropy(mcc) OVER month_before, 4) AS DECIMAL(10, 4)) END AS mcc_entropy_30d,
       CAST(count(*) OVER all_before AS INTEGER) AS txn_count_total,
       CAST(count(DISTINCT merchant_id) OVER week_before AS INTEGER) AS distinct_merchants_7d,
       CAST(count(DISTINCT merchant_country) OVER month_before AS INTEGER) AS distinct_countries_30d,
       CAST((epoch_us(requested_at) - epoch_us(max(requested_at) OVER all_before)) // 86400000000 AS INTEGER) AS days_since_last_txn
FROM auths
WINDOW month_before AS (PARTITION BY card_id ORDER BY requested_at
                        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       week_before AS (PARTITION BY card_id ORDER BY requested_at
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       all_before AS (PARTITION BY card_id ORDER BY requested_at
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
