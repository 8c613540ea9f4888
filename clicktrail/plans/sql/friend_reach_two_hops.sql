-- Distinct friends, and distinct vertices within two hops, per vertex.
WITH pairs AS (
    SELECT DISTINCT
        CASE WHEN friend1 IS NULL OR friend2 IS NULL THEN friend1 ELSE least(friend1, friend2) END AS user_id_1,
        CASE WHEN friend1 IS NULL OR friend2 IS NULL THEN friend2 ELSE greatest(friend1, friend2) END AS user_id_2
    FROM friends
),
adj AS (
    SELECT user_id_1 AS src, user_id_2 AS dst FROM pairs WHERE user_id_1 <> user_id_2
    UNION
    SELECT user_id_2 AS src, user_id_1 AS dst FROM pairs WHERE user_id_1 <> user_id_2
),
vertices AS (
    SELECT user_id_1 AS user_id FROM pairs WHERE user_id_1 IS NOT NULL
    UNION SELECT user_id_2 FROM pairs WHERE user_id_2 IS NOT NULL
),
reach AS (
    SELECT src AS u, dst AS x FROM adj
    UNION
    SELECT a.src, b.dst FROM adj a JOIN adj b ON a.dst = b.src WHERE a.src <> b.dst
)
SELECT v.user_id,
    (SELECT count(*) FROM adj WHERE adj.src = v.user_id) AS friends,
    (SELECT count(*) FROM reach WHERE reach.u = v.user_id) AS reach_2
FROM vertices v
