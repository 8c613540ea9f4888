-- Each client's top three products as an ordered list.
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
with_products AS (
    SELECT c.user_id, c.product_id, p.category_id, k.category_code, c.event_count
    FROM counted c JOIN product_ids p ON p.product_id = c.product_id
    LEFT JOIN cats k ON k.category_id = p.category_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY event_count DESC, product_id ASC NULLS LAST, category_id ASC NULLS LAST) AS rk
    FROM with_products
),
doc_rows AS (
    SELECT d.client_id, r.product_id, r.category_id, r.category_code, r.event_count, r.rk
    FROM ranked r
    JOIN (SELECT client_id, user_id FROM devices_t WHERE user_id IS NOT NULL) d ON d.user_id = r.user_id
)
SELECT client_id, list({'product_id': product_id, 'category_id': category_id, 'category_code': category_code, 'event_count': event_count} ORDER BY rk) AS recommendations
FROM doc_rows WHERE rk <= 3 GROUP BY client_id
