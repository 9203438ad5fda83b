-- Runs of at least three small approved payments of a card, an hour apart at most, and the large payment that follows within a week.
WITH auths AS (
    SELECT DISTINCT ON (auth_id) * FROM card_auths WHERE approved AND amount IS NOT NULL
),
tests AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY card_id ORDER BY requested_at) + INTERVAL 60 MINUTES AS is_new
    FROM auths WHERE amount <= 20
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY card_id ORDER BY requested_at) AS run
    FROM tests
),
runs AS (
    SELECT card_id, min(requested_at) AS first_test_at, max(requested_at) AS last_test_at, count(*) AS tests
    FROM numbered GROUP BY card_id, run HAVING count(*) >= 3
)
SELECT r.card_id, first_test_at, last_test_at, tests, a.auth_id AS cashout_auth_id, a.requested_at AS cashout_at, a.amount AS cashout_amount
FROM runs r JOIN auths a ON a.card_id = r.card_id AND a.amount >= 100
    AND a.requested_at > last_test_at AND a.requested_at <= last_test_at + INTERVAL 7 DAYS
QUALIFY row_number() OVER (PARTITION BY r.card_id, first_test_at ORDER BY a.requested_at, a.auth_id) = 1
