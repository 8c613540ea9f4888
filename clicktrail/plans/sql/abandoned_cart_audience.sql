-- Clients to remind of products that their user left in the cart.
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
), typed_messages AS (
    SELECT message_id, client_id,
        message_type || '_' || CAST(campaign_id AS VARCHAR) AS campaign_type_id,
        CASE
            WHEN NOT regexp_full_match(sent_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(sent_at) = 10 THEN try_strptime(sent_at, '%Y-%m-%d')
            ELSE try_strptime(substr(sent_at, 1, 10) || ' ' || substr(sent_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(sent_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(sent_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(sent_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(sent_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(sent_at, -5, 2) AS INT) * 60 + CAST(substr(sent_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS sent_at, CASE
            WHEN NOT regexp_full_match(opened_first_time_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(opened_first_time_at) = 10 THEN try_strptime(opened_first_time_at, '%Y-%m-%d')
            ELSE try_strptime(substr(opened_first_time_at, 1, 10) || ' ' || substr(opened_first_time_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(opened_first_time_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(opened_first_time_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(opened_first_time_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(opened_first_time_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(opened_first_time_at, -5, 2) AS INT) * 60 + CAST(substr(opened_first_time_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS opened_first_time_at, CASE
            WHEN NOT regexp_full_match(opened_last_time_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(opened_last_time_at) = 10 THEN try_strptime(opened_last_time_at, '%Y-%m-%d')
            ELSE try_strptime(substr(opened_last_time_at, 1, 10) || ' ' || substr(opened_last_time_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(opened_last_time_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(opened_last_time_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(opened_last_time_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(opened_last_time_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(opened_last_time_at, -5, 2) AS INT) * 60 + CAST(substr(opened_last_time_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS opened_last_time_at, CASE
            WHEN NOT regexp_full_match(clicked_first_time_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(clicked_first_time_at) = 10 THEN try_strptime(clicked_first_time_at, '%Y-%m-%d')
            ELSE try_strptime(substr(clicked_first_time_at, 1, 10) || ' ' || substr(clicked_first_time_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(clicked_first_time_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(clicked_first_time_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(clicked_first_time_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(clicked_first_time_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(clicked_first_time_at, -5, 2) AS INT) * 60 + CAST(substr(clicked_first_time_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS clicked_first_time_at, CASE
            WHEN NOT regexp_full_match(clicked_last_time_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(clicked_last_time_at) = 10 THEN try_strptime(clicked_last_time_at, '%Y-%m-%d')
            ELSE try_strptime(substr(clicked_last_time_at, 1, 10) || ' ' || substr(clicked_last_time_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(clicked_last_time_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(clicked_last_time_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(clicked_last_time_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(clicked_last_time_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(clicked_last_time_at, -5, 2) AS INT) * 60 + CAST(substr(clicked_last_time_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS clicked_last_time_at, CASE
            WHEN NOT regexp_full_match(unsubscribed_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(unsubscribed_at) = 10 THEN try_strptime(unsubscribed_at, '%Y-%m-%d')
            ELSE try_strptime(substr(unsubscribed_at, 1, 10) || ' ' || substr(unsubscribed_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(unsubscribed_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(unsubscribed_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(unsubscribed_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(unsubscribed_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(unsubscribed_at, -5, 2) AS INT) * 60 + CAST(substr(unsubscribed_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS unsubscribed_at, CASE
            WHEN NOT regexp_full_match(hard_bounced_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(hard_bounced_at) = 10 THEN try_strptime(hard_bounced_at, '%Y-%m-%d')
            ELSE try_strptime(substr(hard_bounced_at, 1, 10) || ' ' || substr(hard_bounced_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(hard_bounced_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(hard_bounced_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(hard_bounced_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(hard_bounced_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(hard_bounced_at, -5, 2) AS INT) * 60 + CAST(substr(hard_bounced_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS hard_bounced_at, CASE
            WHEN NOT regexp_full_match(soft_bounced_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(soft_bounced_at) = 10 THEN try_strptime(soft_bounced_at, '%Y-%m-%d')
            ELSE try_strptime(substr(soft_bounced_at, 1, 10) || ' ' || substr(soft_bounced_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(soft_bounced_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(soft_bounced_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(soft_bounced_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(soft_bounced_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(soft_bounced_at, -5, 2) AS INT) * 60 + CAST(substr(soft_bounced_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS soft_bounced_at, CASE
            WHEN NOT regexp_full_match(complained_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(complained_at) = 10 THEN try_strptime(complained_at, '%Y-%m-%d')
            ELSE try_strptime(substr(complained_at, 1, 10) || ' ' || substr(complained_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(complained_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(complained_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(complained_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(complained_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(complained_at, -5, 2) AS INT) * 60 + CAST(substr(complained_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS complained_at, CASE
            WHEN NOT regexp_full_match(blocked_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(blocked_at) = 10 THEN try_strptime(blocked_at, '%Y-%m-%d')
            ELSE try_strptime(substr(blocked_at, 1, 10) || ' ' || substr(blocked_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(blocked_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(blocked_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(blocked_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(blocked_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(blocked_at, -5, 2) AS INT) * 60 + CAST(substr(blocked_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS blocked_at, CASE
            WHEN NOT regexp_full_match(purchased_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(purchased_at) = 10 THEN try_strptime(purchased_at, '%Y-%m-%d')
            ELSE try_strptime(substr(purchased_at, 1, 10) || ' ' || substr(purchased_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(purchased_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(purchased_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(purchased_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(purchased_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(purchased_at, -5, 2) AS INT) * 60 + CAST(substr(purchased_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS purchased_at
    FROM messages
), carts AS (
    SELECT user_id, product_id, max(event_time) AS carted_at FROM typed_events WHERE event_type = 'cart' GROUP BY ALL
), abandoned AS (
    SELECT c.*, (SELECT max(price) FROM typed_events e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
        AND e.event_time = c.carted_at AND e.event_type = 'cart') AS price
    FROM carts c WHERE carted_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM typed_events e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
            AND e.event_type IN ('remove_from_cart', 'purchase') AND e.event_time >= c.carted_at)
), clients AS (
    SELECT client_id, CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id FROM typed_messages GROUP BY client_id
    HAVING count(unsubscribed_at) + count(complained_at) + count(hard_bounced_at) = 0
)
SELECT client_id, product_id, user_id, carted_at, price FROM abandoned JOIN clients USING (user_id)
