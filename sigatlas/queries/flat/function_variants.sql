-- The variants of each distinct function, by its id.
-- uses: original_members
SELECT id, proto_qual, r.crate_symbol AS via_crate, count(*) AS n_mapped,
       bool_or(kind = 'owner') AS owner_mapped
FROM original_members JOIN (SELECT DISTINCT * FROM import_map) r ON from_type = lookup_key
WHERE r.crate_symbol IN (SELECT decl.crate_symbol FROM type_decl)
GROUP BY ALL
