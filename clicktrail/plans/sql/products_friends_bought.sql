-- The ten products that most of a user's friends bought and the user did not.
WITH known AS (
    SELECT DISTINCT CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id
    FROM (SELECT client_id FROM messages UNION ALL SELECT client_id FROM first_purchases)
), links AS (
    SELECT friend1 AS user_id, friend2 AS friend FROM friends UNION SELECT friend2, friend1 FROM friends
), bought AS (
    SELECT DISTINCT user_id, product_id FROM shop_events SEMI JOIN known USING (user_id)
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
), counted AS (
    SELECT links.user_id, product_id, count(*) AS friends_bought
    FROM links JOIN bought ON friend = bought.user_id
    WHERE links.user_id != friend AND links.user_id IN (SELECT user_id FROM known WHERE user_id IS NOT NULL)
    GROUP BY ALL
)
SELECT user_id, product_id,
    row_number() OVER (PARTITION BY user_id ORDER BY friends_bought DESC, buyers DESC, product_id) AS rank, friends_bought, buyers
FROM (SELECT * FROM counted ANTI JOIN bought USING (user_id, product_id))
JOIN (SELECT product_id, count(*) AS buyers FROM bought GROUP BY ALL) USING (product_id)
QUALIFY rank <= 10
