-- For each product, the ten others that share most sessions with it.
WITH held AS (
    SELECT DISTINCT user_session, product_id FROM shop_events
    WHERE event_type IN ('view', 'purchase') AND user_session IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS sessions_together
    FROM held a JOIN held b ON a.user_session = b.user_session AND a.product_id <> b.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions_together DESC, related_product_id) AS rank FROM pairs
)
SELECT product_id, related_product_id, rank, sessions_together,
    (SELECT count(*) FROM held h WHERE h.product_id = ranked.product_id) AS sessions
FROM ranked WHERE rank <= 10
