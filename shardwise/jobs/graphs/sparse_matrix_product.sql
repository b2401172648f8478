-- The non-zero cells of the link matrix times itself.
WITH cells AS (
    SELECT src, dst, sum(weight) AS weight
    FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
)
SELECT a.src AS row_id, b.dst AS col_id, sum(a.weight * b.weight)::BIGINT AS product
FROM cells a JOIN cells b ON a.dst = b.src
GROUP BY row_id, col_id HAVING product <> 0
