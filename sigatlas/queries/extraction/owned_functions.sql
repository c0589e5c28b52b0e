-- Free functions and methods, each with the description of its owner.
-- uses: describe_types
SELECT f.*, i.since AS impl_since, if(t.ref_id IS NULL, NULL, t) AS owner,
       CASE WHEN t.ref_id IS NULL THEN NULL WHEN f.item_kind = 'fn' THEN 'module'
            WHEN i.trait_ref_id IS NULL THEN 'type' ELSE 'trait' END AS owner_kind
FROM fn_facts f
LEFT JOIN impl_facts i ON i.impl_id = f.impl_id
LEFT JOIN describe_types t
    ON t.ref_id = if(f.item_kind = 'fn', f.module_ref_id, coalesce(i.trait_ref_id, i.self_ref_id))
WHERE f.item_kind IN ('fn', 'impl_fn')
