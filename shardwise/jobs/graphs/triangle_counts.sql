-- Each node's neighbours, and the triangles that it is a corner of.
WITH links AS (
    SELECT DISTINCT src, dst FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL
),
nodes AS (
    SELECT src AS node_id FROM links UNION SELECT dst FROM links
),
edges AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM links WHERE src <> dst
),
ends AS (
    SELECT unnest([low, high]) AS node_id FROM edges
),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS node_id
    FROM edges a JOIN edges b ON b.low = a.high JOIN edges c ON c.low = a.low AND c.high = b.high
)
SELECT node_id, coalesce(degrees.n, 0) AS n_neighbours, coalesce(triangles.n, 0) AS n_triangles
FROM nodes
LEFT JOIN (SELECT node_id, count(*) AS n FROM ends GROUP BY node_id) degrees USING (node_id)
LEFT JOIN (SELECT node_id, count(*) AS n FROM corners GROUP BY node_id) triangles USING (node_id)
