-- Typed shop events: parsed time and price, every row kept.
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
)
SELECT event_time, event_type, product_id, user_id, user_session, price FROM typed_events
