-- Each node's PageRank after ten iterations with a damping of 0.85.
WITH RECURSIVE links AS (
    SELECT DISTINCT src, dst FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL
),
nodes AS (
    SELECT node_id, count(src) AS degree, count(*) OVER () AS n
    FROM (SELECT src AS node_id FROM links UNION SELECT dst FROM links)
    LEFT JOIN links ON src = node_id GROUP BY node_id
),
iterations AS (
    SELECT 0 AS done, node_id, degree, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT done + 1, node_id, degree, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(degree = 0, score, 0)) OVER () / n)
    FROM iterations LEFT JOIN (
        SELECT dst, sum(score / degree) AS received
        FROM iterations JOIN links ON src = node_id GROUP BY dst
    ) ON dst = node_id
    WHERE done < 10
)
SELECT node_id, score FROM iterations WHERE done = 10
