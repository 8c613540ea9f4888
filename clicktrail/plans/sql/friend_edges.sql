-- FRIEND_WITH edges in both directions between known users; a self-pair gives one edge.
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
known_pairs AS (
    SELECT * FROM pairs
    WHERE user_id_1 IN (SELECT user_id FROM users_t) AND user_id_2 IN (SELECT user_id FROM users_t)
)
SELECT user_id_1 AS src, user_id_2 AS dst FROM known_pairs
UNION
SELECT user_id_2, user_id_1 FROM known_pairs
