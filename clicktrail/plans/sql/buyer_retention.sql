-- Of the users who first purchased in a month, the share that purchased again in each later month.
WITH typed_events AS (
    SELECT CASE
            WHEN NOT regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(event_time) = 10 THEN try_strptime(event_time, '%Y-%m-%d')
            ELSE try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(event_time, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(event_time, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(event_time, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(event_time, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(event_time, -5, 2) AS INT) * 60 + CAST(substr(event_time, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS event_time, event_type, product_id, user_id, user_session,
        CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(ROUND(TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DECIMAL(38, 18)), 2) AS DECIMAL(19, 2)) END AS price, category_id
    FROM shop_events
), firsts AS (
    SELECT CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id,
        CASE
            WHEN NOT regexp_full_match(first_purchase_date, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(first_purchase_date) = 10 THEN try_strptime(first_purchase_date, '%Y-%m-%d')
            ELSE try_strptime(substr(first_purchase_date, 1, 10) || ' ' || substr(first_purchase_date, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(first_purchase_date, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(first_purchase_date, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(first_purchase_date, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(first_purchase_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(first_purchase_date, -5, 2) AS INT) * 60 + CAST(substr(first_purchase_date, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS first_time
    FROM first_purchases
), cohorts AS (
    SELECT user_id, CAST(date_trunc('month', min(first_time)) AS DATE) AS cohort_month
    FROM firsts WHERE user_id IS NOT NULL AND first_time IS NOT NULL GROUP BY user_id
), purchases AS (
    SELECT cohort_month, datediff('month', cohort_month, event_time) AS months_since, count(DISTINCT user_id) AS buyers
    FROM typed_events JOIN cohorts USING (user_id) WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_users, buyers,
    CAST((buyers * 20000 + cohort_users) // (2 * cohort_users) / 100 AS DECIMAL(5, 2)) AS retention_percentage
FROM purchases JOIN (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY ALL) USING (cohort_month)
WHERE months_since > 0
