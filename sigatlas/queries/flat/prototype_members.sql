-- The members of originals and variants together.
-- uses: function_variants, register_types
SELECT v.via_crate, m.* REPLACE (
           if(r.to_type IS NULL, m.lookup_key, coalesce(t.lookup_key, '????')) AS lookup_key,
           if(r.to_type IS NULL, m.symbol, coalesce(t.symbol, '????')) AS symbol,
           if(r.to_type IS NULL, m.module_symbol, coalesce(t.module_symbol, '????'))
               AS module_symbol,
           if(r.to_type IS NULL, m.crate_symbol, coalesce(t.crate_symbol, '????')) AS crate_symbol)
FROM function_variants v
JOIN original_members m ON m.id = v.id
LEFT JOIN (SELECT DISTINCT * FROM import_map) r
    ON r.crate_symbol = v.via_crate AND r.from_type = m.lookup_key
LEFT JOIN register_types t ON t.lookup_key = r.to_type
UNION ALL BY NAME FROM original_members
