-- The members of each distinct function, by its id.
-- uses: function_slots, declared_elements
WITH parts AS (
    SELECT lookup_key AS parent_key, 'nominal' AS category, 1 AS item_order,
           len(elements) > 0 AS is_wrapper, lookup_key, symbol, module_symbol, crate_symbol
    FROM declarations WHERE alias IS NULL
    UNION ALL BY NAME SELECT *, false AS is_wrapper FROM declared_elements
)
SELECT id, proto_qual, kind, slot_order, parts.* EXCLUDE (parent_key),
       if(category = 'nominal', generics, []) AS generic_args
FROM function_slots JOIN parts ON parent_key = slot_key
