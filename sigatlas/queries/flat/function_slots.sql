-- The present slots of each distinct function.
-- uses: clean_functions
FROM (
    SELECT id, proto_qual, 'owner' AS kind, 1 AS slot_order, owner_key AS slot_key,
           owner_generics AS generics
    FROM clean_functions
    UNION ALL SELECT id, proto_qual, 'return', 1, return_key, [] FROM clean_functions
    UNION ALL SELECT id, proto_qual, 'arg', generate_subscripts(arg_keys, 1)::INT, unnest(arg_keys),
    []
    FROM clean_functions
) WHERE slot_key IS NOT NULL
