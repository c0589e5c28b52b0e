-- The innermost types of nested slices and tuples.
-- uses: declared_elements
WITH RECURSIVE reached(container_key, leaf_key, depth) USING KEY (container_key, leaf_key) AS (
    SELECT DISTINCT parent_key, lookup_key, 1 FROM declared_elements
    UNION ALL
    SELECT DISTINCT r.container_key, lookup_key, r.depth + 1
    FROM reached r JOIN declared_elements ON parent_key = r.leaf_key
    ANTI JOIN recurring.reached known
        ON known.container_key = r.container_key AND known.leaf_key = lookup_key
)
FROM reached WHERE leaf_key NOT IN (SELECT parent_key FROM declared_elements)
