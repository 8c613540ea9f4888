-- After the whole stream, the same rows as the batch top products.
WITH devices_t AS (
    SELECT DISTINCT client_id, CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id FROM messages
),
product_ids AS (
    SELECT DISTINCT coalesce(CAST(product_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(category_id AS VARCHAR), 'nan') AS id, product_id, category_id FROM shop_events
),
cats AS (
    SELECT category_id, min(category_code) AS category_code FROM shop_events GROUP BY category_id
),
counted AS (
    SELECT user_id, product_id, count(*) AS event_count FROM shop_events
    WHERE event_type IN ('view', 'purchase') GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_count DESC, product_id ASC NULLS LAST) AS rk
    FROM counted
),
top_rows AS (
    SELECT d.client_id, r.product_id, p.category_id, c.category_code, r.event_count
    FROM ranked r
    JOIN devices_t d ON d.user_id = r.user_id
    JOIN product_ids p ON p.product_id = r.product_id
    JOIN cats c ON c.category_id = p.category_id
    WHERE r.rk <= 5
)
SELECT * FROM top_rows
