-- The one declaration that counts for each key.
SELECT lookup_key, decl.symbol, decl.module_symbol, decl.crate_symbol, decl.alias,
       CASE WHEN decl.slice_member IS NOT NULL THEN 'slice'
            WHEN decl.tuple_members IS NOT NULL THEN 'tuple' ELSE 'nominal' END AS category,
       coalesce(decl.slice_member, decl.tuple_members, []) AS elements
FROM type_decl
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY decl.alias IS NOT NULL, src_crate) = 1
