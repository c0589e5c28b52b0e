-- Once per crate, every type that its signatures use or that it publishes.
-- uses: attach_generics, resolved_slots, first_reexport
WITH bare_paths AS (
    SELECT crate, slot_key AS path
    FROM resolved_slots JOIN owned_functions USING (fn_id) WHERE ref_id IS NULL
    UNION SELECT crate_symbol, to_type FROM first_reexport
), mentions AS (
    SELECT f.crate, s.* FROM resolved_slots s JOIN owned_functions f USING (fn_id)
    WHERE ref_id IS NOT NULL
    UNION ALL BY NAME
    SELECT crate, true AS is_owner, owner_key AS lookup_key, owner_symbol AS symbol,
           if(owner_kind = 'module', NULL, owner.since) AS since,
           owner.ref_id, owner.shape, owner.module_symbol, owner.crate_symbol, owner.member_keys
    FROM owned_functions JOIN attach_generics USING (fn_id) WHERE owner_kind IS NOT NULL
    UNION ALL BY NAME
    SELECT crate, path AS lookup_key, string_split(path, '::') AS parts, parts[-1] AS symbol,
           if(len(parts) > 2, array_to_string(parts[2:-2], '::'), NULL) AS module_symbol,
           if(len(parts) > 1, parts[1], NULL) AS crate_symbol
    FROM bare_paths
)
SELECT crate, lookup_key, symbol, module_symbol, crate_symbol,
       if(shape IN ('slice', 'tuple'), shape, 'nominal') AS category, member_keys,
       if(shape = 'self', 'Self', NULL) AS alias,
       CASE WHEN regexp_full_match(since, '[0-9]+\.[0-9]+\.[0-9]+') THEN since
            WHEN since = 'future' THEN 'future...'
            WHEN since IS NOT NULL THEN 'unknown...' END AS deprecated
FROM mentions
QUALIFY row_number() OVER (
    PARTITION BY crate, lookup_key
    ORDER BY alias NULLS FIRST, ref_id NULLS LAST, is_owner NULLS FIRST, since NULLS LAST) = 1
