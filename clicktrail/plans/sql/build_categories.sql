-- One row per category with its smallest non-null code.
WITH cats AS (
    SELECT category_id, min(category_code) AS category_code FROM shop_events GROUP BY category_id
)
SELECT category_id, category_code FROM cats
