-- Distinct other friends per known user, and how many of them are known users.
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
adj AS (
    SELECT user_id_1 AS src, user_id_2 AS dst FROM pairs WHERE user_id_1 <> user_id_2
    UNION
    SELECT user_id_2 AS src, user_id_1 AS dst FROM pairs WHERE user_id_1 <> user_id_2
)
SELECT u.user_id, count(a.dst) AS friend_count,
    count(a.dst) FILTER (WHERE a.dst IN (SELECT user_id FROM users_t WHERE user_id IS NOT NULL)) AS known_friend_count
FROM (SELECT user_id FROM users_t WHERE user_id IS NOT NULL) u LEFT JOIN adj a ON a.src = u.user_id
GROUP BY u.user_id
