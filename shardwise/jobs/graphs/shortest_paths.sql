-- The cost and the links of each node's cheapest route to the most linked-to node.
WITH RECURSIVE links AS (
    SELECT src, dst, min(weight) AS weight
    FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0 GROUP BY src, dst
),
routes(node_id, route) USING KEY (node_id) AS (
    (SELECT dst, [0, 0]::BIGINT[] FROM links GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1)
    UNION ALL
    SELECT src, min([changed.route[1] + weight, changed.route[2] + 1]) AS offer
    FROM routes changed
    JOIN links ON dst = changed.node_id
    LEFT JOIN recurring.routes known ON known.node_id = src
    GROUP BY src, known.route HAVING known.route IS NULL OR offer < known.route
)
SELECT node_id, route[1] AS distance, route[2] AS hops
FROM (SELECT src AS node_id FROM links UNION SELECT dst FROM links) LEFT JOIN routes USING (node_id)
