-- Rows per entity of the table, collection and graph layers.
WITH users_t AS (
    SELECT DISTINCT CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id
    FROM (SELECT client_id FROM messages UNION ALL SELECT client_id FROM first_purchases)
),
pairs AS (
    SELECT DISTINCT
        CASE WHEN friend1 IS NULL OR friend2 IS NULL THEN friend1 ELSE least(friend1, friend2) END AS user_id_1,
        CASE WHEN friend1 IS NULL OR friend2 IS NULL THEN friend2 ELSE greatest(friend1, friend2) END AS user_id_2
    FROM friends
),
cats AS (SELECT category_id, min(category_code) AS category_code FROM shop_events GROUP BY category_id),
prods AS (SELECT DISTINCT coalesce(CAST(product_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(category_id AS VARCHAR), 'nan') AS id, product_id, category_id FROM shop_events),
camps AS (
    SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS campaign_type_id, id AS campaign_id,
        campaign_type, channel, topic, position
    FROM campaigns
),
devs AS (SELECT DISTINCT client_id, CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id FROM messages),
msgs AS (
    SELECT message_id, client_id, message_type || '_' || CAST(campaign_id AS VARCHAR) AS campaign_type_id FROM messages
),
bulk AS (
    SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS campaign_type_id,
        CASE
            WHEN NOT regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(started_at) = 10 THEN try_strptime(started_at, '%Y-%m-%d')
            ELSE try_strptime(substr(started_at, 1, 10) || ' ' || substr(started_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(started_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(started_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(started_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(started_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(started_at, -5, 2) AS INT) * 60 + CAST(substr(started_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS started_at, CASE
            WHEN NOT regexp_full_match(finished_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(finished_at) = 10 THEN try_strptime(finished_at, '%Y-%m-%d')
            ELSE try_strptime(substr(finished_at, 1, 10) || ' ' || substr(finished_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(finished_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(finished_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(finished_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(finished_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(finished_at, -5, 2) AS INT) * 60 + CAST(substr(finished_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS finished_at, total_count,
        CASE lower(trim(ab_test)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS ab_test, CASE lower(trim(warmup_mode)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS warmup_mode, hour_limit, CASE lower(trim(is_test)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_test
    FROM campaigns WHERE campaign_type = 'bulk'
),
subj AS (
    SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS campaign_type_id, subject_length,
        CASE lower(trim(subject_with_personalization)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_personalization, CASE lower(trim(subject_with_deadline)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_deadline, CASE lower(trim(subject_with_emoji)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_emoji, CASE lower(trim(subject_with_bonuses)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_bonuses, CASE lower(trim(subject_with_discount)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_discount, CASE lower(trim(subject_with_saleout)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_saleout
    FROM campaigns
),
table_counts AS (
    SELECT 'users' AS name, count(*) AS n FROM users_t
    UNION ALL SELECT 'categories', count(*) FROM cats
    UNION ALL SELECT 'campaigns', count(*) FROM camps
    UNION ALL SELECT 'user_friends', count(*) FROM pairs
    UNION ALL SELECT 'events', count(*) FROM shop_events
    UNION ALL SELECT 'products', count(*) FROM prods
    UNION ALL SELECT 'user_devices', count(*) FROM devs
    UNION ALL SELECT 'messages', count(*) FROM messages
    UNION ALL SELECT 'bulk_campaign_attributes', count(*) FROM bulk
    UNION ALL SELECT 'campaign_subject_attributes', count(*) FROM subj
),
collection_counts AS (
    SELECT 'users' AS name, count(*) AS n FROM users_t WHERE user_id IS NOT NULL
    UNION ALL SELECT 'products', count(*) FROM prods
    UNION ALL SELECT 'events', count(*) FROM shop_events
    UNION ALL SELECT 'campaigns', count(DISTINCT campaign_type_id) FROM camps
    UNION ALL SELECT 'messages', count(*) FROM messages
),
graph_counts AS (
    SELECT 'user_nodes' AS name, count(*) AS n FROM users_t WHERE user_id IS NOT NULL
    UNION ALL SELECT 'category_nodes', count(*) FROM cats
    UNION ALL SELECT 'product_nodes', count(DISTINCT product_id) FROM prods
    UNION ALL SELECT 'campaign_nodes', count(DISTINCT campaign_type_id) FROM camps
    UNION ALL SELECT 'message_nodes', count(DISTINCT message_id) FROM messages
    UNION ALL SELECT 'device_nodes', count(*) FROM devs WHERE client_id IS NOT NULL
    UNION ALL SELECT 'friend_edges', count(*) FROM (
        SELECT user_id_1, user_id_2 FROM pairs
        WHERE user_id_1 IN (SELECT user_id FROM users_t) AND user_id_2 IN (SELECT user_id FROM users_t)
        UNION SELECT user_id_2, user_id_1 FROM pairs
        WHERE user_id_1 IN (SELECT user_id FROM users_t) AND user_id_2 IN (SELECT user_id FROM users_t))
    UNION ALL SELECT 'belongs_to_edges', count(*) FROM (SELECT DISTINCT product_id, category_id FROM prods
        WHERE product_id IS NOT NULL AND category_id IN (SELECT category_id FROM cats))
    UNION ALL SELECT 'sent_message_edges', count(*) FROM (SELECT DISTINCT campaign_type_id, message_id FROM msgs
        WHERE message_id IS NOT NULL AND campaign_type_id IN (SELECT campaign_type_id FROM camps))
    UNION ALL SELECT 'has_device_edges', count(*) FROM (SELECT DISTINCT user_id, client_id FROM devs WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'device_received_edges', count(*) FROM (SELECT DISTINCT client_id, message_id FROM msgs
        WHERE client_id IS NOT NULL AND message_id IS NOT NULL)
    UNION ALL SELECT 'user_received_edges', count(*) FROM (SELECT DISTINCT d.user_id, m.message_id FROM msgs m
        JOIN devs d ON d.client_id = m.client_id WHERE d.user_id IS NOT NULL AND m.message_id IS NOT NULL)
    UNION ALL SELECT 'performed_event_edges', count(*) FROM shop_events
        WHERE user_id IN (SELECT user_id FROM users_t WHERE user_id IS NOT NULL)
          AND product_id IN (SELECT product_id FROM prods WHERE product_id IS NOT NULL)
)
SELECT 'table' AS layer, name AS entity, n AS rows FROM table_counts
UNION ALL SELECT 'collection', name, n FROM collection_counts
UNION ALL SELECT 'graph', name, n FROM graph_counts
