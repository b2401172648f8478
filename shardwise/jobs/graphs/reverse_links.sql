-- The distinct sources of each node, in ascending pages of 1,000.
WITH links AS (
    SELECT DISTINCT src, dst FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL
),
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) + 999) // 1000 AS page_no,
           count(*) OVER (PARTITION BY dst) AS n_sources
    FROM links
)
SELECT dst, page_no, list(src ORDER BY src) AS sources, n_sources
FROM paged GROUP BY dst, page_no, n_sources
