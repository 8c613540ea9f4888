-- Distinct users decoded from the client ids of messages and first purchases.
WITH users_t AS (
    SELECT DISTINCT CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id
    FROM (SELECT client_id FROM messages UNION ALL SELECT client_id FROM first_purchases)
)
SELECT user_id FROM users_t
