-- Type keys that are used without a real declaration.
-- uses: record_slots, listed_elements
WITH uses AS (
    SELECT slot_key AS used, kind AS role, src_crate FROM record_slots
    UNION ALL SELECT from_type, 'from_type', crate_symbol FROM import_map
    UNION ALL SELECT to_type, 'to_type', crate_symbol FROM import_map
)
SELECT used AS lookup_key, role,
       CASE WHEN used IN (SELECT lookup_key FROM type_decl) THEN 'alias_only'
            WHEN used IN (SELECT lookup_key FROM listed_elements) THEN 'element_only'
            ELSE 'undeclared' END AS problem,
       count(*) AS n_references, count(DISTINCT src_crate) AS n_crates
FROM uses WHERE used NOT IN (SELECT lookup_key FROM type_decl WHERE decl.alias IS NULL)
GROUP BY used, role
