-- Part sizes and positions of five contiguous near-equal parts of the messages.
WITH n AS (SELECT count(*) AS n FROM messages),
sizes AS (
    SELECT CAST(i AS INTEGER) AS part, n // 5 + CASE WHEN i <= n % 5 THEN 1 ELSE 0 END AS rows, n
    FROM n, range(1, 6) t(i)
),
placed AS (
    SELECT part, rows, sum(rows) OVER (ORDER BY part) - rows AS first_position FROM sizes
)
SELECT part, CAST(rows AS BIGINT) AS rows,
    CASE WHEN rows > 0 THEN CAST(first_position AS BIGINT) END AS first_position,
    CASE WHEN rows > 0 THEN CAST(first_position + rows - 1 AS BIGINT) END AS last_position
FROM placed
