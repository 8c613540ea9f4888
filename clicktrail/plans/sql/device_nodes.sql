-- One node per client of messages with its decoded user.
WITH devices_t AS (
    SELECT DISTINCT client_id, CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id FROM messages
)
SELECT client_id, user_id FROM devices_t
