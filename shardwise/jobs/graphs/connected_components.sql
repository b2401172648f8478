-- Each node with the smallest id that it is connected to, spread one link at a time.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([src, dst]) AS one, unnest([dst, src]) AS other
    FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL
),
spread(node_id, component_id) USING KEY (node_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM spread changed
    JOIN links ON one = changed.node_id
    JOIN recurring.spread known ON known.node_id = other
    WHERE changed.component_id < known.component_id GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS n_nodes FROM spread
