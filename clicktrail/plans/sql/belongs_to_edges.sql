-- BELONGS_TO from each product to every one of its categories.
WITH product_ids AS (
    SELECT DISTINCT coalesce(CAST(product_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(category_id AS VARCHAR), 'nan') AS id, product_id, category_id FROM shop_events
),
cats AS (
    SELECT category_id, min(category_code) AS category_code FROM shop_events GROUP BY category_id
)
SELECT DISTINCT product_id AS src, category_id AS dst FROM product_ids WHERE product_id IS NOT NULL AND category_id IN (SELECT category_id FROM cats)
