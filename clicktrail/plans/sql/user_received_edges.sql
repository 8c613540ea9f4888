-- RECEIVED from users to messages, through the receiving device.
WITH devices_t AS (
    SELECT DISTINCT client_id, CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id FROM messages
)
SELECT DISTINCT d.user_id AS src, m.message_id AS dst
FROM messages m JOIN devices_t d ON d.client_id = m.client_id
WHERE d.user_id IS NOT NULL AND m.message_id IS NOT NULL
