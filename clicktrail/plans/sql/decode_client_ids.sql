-- Each distinct client id of messages and first purchases split into user and device.
SELECT client_id,
    starts_with(CAST(client_id AS VARCHAR), '151591562') AS prefix_ok,
    CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND length(CAST(client_id AS VARCHAR)) > 9 THEN CAST(substr(CAST(client_id AS VARCHAR), 10, 9) AS BIGINT) END AS user_id,
    CASE WHEN starts_with(CAST(client_id AS VARCHAR), '151591562') AND regexp_full_match(substr(CAST(client_id AS VARCHAR), 19), '\d+') THEN TRY_CAST(substr(CAST(client_id AS VARCHAR), 19) AS BIGINT) END AS device_id
FROM (SELECT client_id FROM messages UNION SELECT client_id FROM first_purchases)
