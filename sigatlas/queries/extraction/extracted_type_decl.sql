-- The nested type records that the facts describe.
-- uses: collect_types
WITH described AS (
    SELECT *, [{lookup_key: array_to_string(parts, '::'), symbol: parts[-1],
                module_symbol: if(len(parts) > 2, array_to_string(parts[2:-2], '::'), NULL),
                crate_symbol: if(len(parts) > 1, parts[1], NULL)}
               FOR parts IN [string_split(path, '::') FOR path IN member_keys]] AS elements
    FROM collect_types
)
SELECT crate AS src_crate, lookup_key,
       {symbol: symbol, module_symbol: module_symbol, crate_symbol: crate_symbol,
        slice_member: if(category = 'slice', elements, NULL),
        tuple_members: if(category = 'tuple', elements, NULL),
        alias: alias, deprecated: deprecated} AS decl
FROM described
