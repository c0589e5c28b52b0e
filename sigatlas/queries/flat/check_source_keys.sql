-- The input records that contradict each other.
-- uses: clean_functions
FROM (
    SELECT 'function_identity' AS rule, proto_qual AS subject,
           array_to_string(owner_generics, ',') AS detail, count(*) AS n
    FROM clean_functions WHERE owner_key IS NOT NULL GROUP BY owner_key, owner_generics, proto_qual
    UNION ALL SELECT 'shared_deprecation', proto_qual, deprecated, count(*)
    FROM clean_functions WHERE owner_key IS NOT NULL AND deprecated IS NOT NULL
    GROUP BY owner_key, proto_qual, deprecated
    UNION ALL SELECT 'type_declaration', lookup_key, NULL, count(DISTINCT decl)
    FROM type_decl WHERE decl.alias IS NULL GROUP BY lookup_key
    UNION ALL SELECT 'repeated_reexport', from_type, crate_symbol, count(*)
    FROM import_map GROUP BY from_type, crate_symbol
) WHERE n > 1
