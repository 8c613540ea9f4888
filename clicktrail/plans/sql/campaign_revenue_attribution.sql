-- Last-touch attribution: each purchase to the latest known-campaign message to its user
-- at or before it and less than seven days earlier (same instant: smallest key).
WITH purchases AS (
    SELECT user_id, CASE
            WHEN NOT regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(event_time) = 10 THEN try_strptime(event_time, '%Y-%m-%d')
            ELSE try_strptime(substr(event_time, 1, 10) || ' ' || substr(event_time, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(event_time, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(event_time, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(event_time, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(event_time, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(event_time, -5, 2) AS INT) * 60 + CAST(substr(event_time, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS t, CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(ROUND(TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DECIMAL(38, 18)), 2) AS DECIMAL(19, 2)) END AS price
    FROM shop_events WHERE event_type = 'purchase'
),
known AS (SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS key FROM campaigns),
touches AS (
    SELECT CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id, CASE
            WHEN NOT regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(sent_at) = 10 THEN try_strptime(sent_at, '%Y-%m-%d')
            ELSE try_strptime(substr(sent_at, 1, 10) || ' ' || substr(sent_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(sent_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(sent_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(sent_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(sent_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(sent_at, -5, 2) AS INT) * 60 + CAST(substr(sent_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS sent_at,
        message_type || '_' || CAST(campaign_id AS VARCHAR) AS key
    FROM messages
),
touch_points AS (
    SELECT user_id, sent_at, min(key) AS key FROM touches
    WHERE sent_at IS NOT NULL AND user_id IS NOT NULL AND key IN (SELECT key FROM known)
    GROUP BY user_id, sent_at
),
matched AS (
    SELECT p.user_id, p.price, tp.key, tp.sent_at, p.t
    FROM (SELECT * FROM purchases WHERE t IS NOT NULL AND user_id IS NOT NULL) p
    ASOF JOIN touch_points tp ON p.user_id = tp.user_id AND p.t >= tp.sent_at
)
SELECT key AS campaign_type_id, count(*) AS purchases, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue,
    count(DISTINCT user_id) AS buyers
FROM matched WHERE t < sent_at + INTERVAL 7 DAY
GROUP BY key
