-- Which crates expose which other crates' types.
-- uses: listed_elements
WITH edges AS (
    SELECT src_crate, crate_symbol AS dependency, count(DISTINCT lookup_key) AS n_types
    FROM (SELECT src_crate, lookup_key, decl.crate_symbol FROM type_decl
          UNION ALL SELECT src_crate, lookup_key, crate_symbol FROM listed_elements)
    WHERE crate_symbol NOT IN ('????', src_crate) GROUP BY ALL
)
SELECT e.*, back.n_types IS NOT NULL AS is_mutual
FROM edges e LEFT JOIN edges back ON back.src_crate = e.dependency AND back.dependency = e.src_crate
