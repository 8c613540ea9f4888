-- Per client of the messages: send span, message and engagement counts, earliest first purchase.
WITH typed AS (
    SELECT client_id, CASE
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
),
per_client AS (
    SELECT client_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages,
        count(opened_first_time_at) AS opened, count(clicked_first_time_at) AS clicked, count(purchased_at) AS purchased
    FROM typed GROUP BY client_id
),
earliest AS (
    SELECT client_id, min(CASE
            WHEN NOT regexp_full_match(first_purchase_date, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(first_purchase_date) = 10 THEN try_strptime(first_purchase_date, '%Y-%m-%d')
            ELSE try_strptime(substr(first_purchase_date, 1, 10) || ' ' || substr(first_purchase_date, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(first_purchase_date, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(first_purchase_date, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(first_purchase_date, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(first_purchase_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(first_purchase_date, -5, 2) AS INT) * 60 + CAST(substr(first_purchase_date, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END) AS first_purchase_date FROM first_purchases GROUP BY client_id
)
SELECT p.client_id, CASE WHEN starts_with(CAST(p.client_id AS VARCHAR), '151591562') AND length(CAST(p.client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(p.client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id, first_sent_at, last_sent_at, messages, opened, clicked, purchased,
    e.first_purchase_date
FROM per_client p LEFT JOIN earliest e ON e.client_id = p.client_id
