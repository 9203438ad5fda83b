-- Merchants that cards visited in the 30 days before they were first tried out, against how common they are among all cards.
WITH auths AS (
    SELECT DISTINCT ON (auth_id) * FROM card_auths
),
tests AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY card_id ORDER BY requested_at) + INTERVAL 60 MINUTES AS is_new
    FROM auths WHERE approved AND amount <= 20
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY card_id ORDER BY requested_at) AS run
    FROM tests
),
runs AS (
    SELECT card_id, min(requested_at) AS first_test_at FROM numbered GROUP BY card_id, run HAVING count(*) >= 3
),
tested AS (
    SELECT card_id, min(first_test_at) AS tested_at FROM runs GROUP BY card_id
),
visits AS (
    SELECT card_id, merchant_id, requested_at,
           coalesce(requested_at < tested_at AND requested_at >= tested_at - INTERVAL 30 DAYS, false) AS exposed
    FROM auths LEFT JOIN tested USING (card_id)
    WHERE merchant_id IS NOT NULL
),
counted AS (
    SELECT merchant_id, count(DISTINCT card_id) FILTER (exposed) AS tested_cards, count(DISTINCT card_id) AS cards,
           min(requested_at) FILTER (exposed) AS first_exposed_at, max(requested_at) FILTER (exposed) AS last_exposed_at,
           (SELECT count(*) FROM tested) AS all_tested, (SELECT count(DISTINCT card_id) FROM visits) AS all_cards
    FROM visits GROUP BY merchant_id
)
SELECT merchant_id, tested_cards, cards,
       (200 * tested_cards * all_cards + cards * all_tested) // (2 * cards * all_tested) / 100 AS lift,
       first_exposed_at, last_exposed_at
FROM counted WHERE tested_cards > 0
