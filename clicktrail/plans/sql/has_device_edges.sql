-- HAS_DEVICE from each known user to its devices.
WITH devices_t AS (
    SELECT DISTINCT client_id, CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id FROM messages
)
SELECT DISTINCT user_id AS src, client_id AS dst FROM devices_t WHERE user_id IS NOT NULL
