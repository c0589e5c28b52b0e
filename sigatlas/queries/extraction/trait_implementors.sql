-- Each pair of a trait and a type that implements it, with its blocks and their items.
-- uses: describe_types
SELECT t.lookup_key AS trait_key, s.lookup_key AS type_key, count(DISTINCT i.impl_id) AS n_impls,
       count(DISTINCT f.crate) AS n_crates,
       coalesce(list(DISTINCT f.name ORDER BY f.name) FILTER (f.item_kind = 'impl_fn'), [])
           AS methods,
       bool_and(i.since IS NOT NULL) AS is_deprecated
FROM impl_facts i
JOIN describe_types t ON t.ref_id = i.trait_ref_id
JOIN describe_types s ON s.ref_id = i.self_ref_id
LEFT JOIN fn_facts f ON f.impl_id = i.impl_id
GROUP BY ALL
