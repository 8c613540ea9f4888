-- Orphan rows and values for each reference of the normalised tables; null references pass.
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
)
SELECT 'user_friends' AS child_table, 'user_id_1' AS child_column, 'users' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT user_id_1) AS orphan_values FROM pairs WHERE user_id_1 IS NOT NULL AND user_id_1 NOT IN (SELECT user_id FROM users_t WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'user_friends' AS child_table, 'user_id_2' AS child_column, 'users' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT user_id_2) AS orphan_values FROM pairs WHERE user_id_2 IS NOT NULL AND user_id_2 NOT IN (SELECT user_id FROM users_t WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'events' AS child_table, 'user_id' AS child_column, 'users' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT user_id) AS orphan_values FROM shop_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_t WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'products' AS child_table, 'category_id' AS child_column, 'categories' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT category_id) AS orphan_values FROM prods WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM cats WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'user_devices' AS child_table, 'user_id' AS child_column, 'users' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT user_id) AS orphan_values FROM devs WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_t WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'messages' AS child_table, 'client_id' AS child_column, 'user_devices' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT client_id) AS orphan_values FROM msgs WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM devs WHERE client_id IS NOT NULL)
UNION ALL
SELECT 'messages' AS child_table, 'campaign_type_id' AS child_column, 'campaigns' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT campaign_type_id) AS orphan_values FROM msgs WHERE campaign_type_id IS NOT NULL AND campaign_type_id NOT IN (SELECT campaign_type_id FROM camps WHERE campaign_type_id IS NOT NULL)
UNION ALL
SELECT 'bulk_campaign_attributes' AS child_table, 'campaign_type_id' AS child_column, 'campaigns' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT campaign_type_id) AS orphan_values FROM bulk WHERE campaign_type_id IS NOT NULL AND campaign_type_id NOT IN (SELECT campaign_type_id FROM camps WHERE campaign_type_id IS NOT NULL)
UNION ALL
SELECT 'campaign_subject_attributes' AS child_table, 'campaign_type_id' AS child_column, 'campaigns' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, count(DISTINCT campaign_type_id) AS orphan_values FROM subj WHERE campaign_type_id IS NOT NULL AND campaign_type_id NOT IN (SELECT campaign_type_id FROM camps WHERE campaign_type_id IS NOT NULL)
