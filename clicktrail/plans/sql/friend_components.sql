-- Connected components labelled by their smallest id: a vertex's label is the
-- smallest vertex it can reach, found by recursively walking the edges.
WITH RECURSIVE pairs AS (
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
walk(start, reached) AS (
    SELECT user_id, user_id FROM vertices
    UNION
    SELECT w.start, a.dst FROM walk w JOIN adj a ON a.src = w.reached
),
labels AS (SELECT start AS user_id, min(reached) AS component_id FROM walk GROUP BY start)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
