-- Repeated, invalid and dangling compiler facts, counted by rule.
WITH slots AS (SELECT DISTINCT * FROM slot_facts)
SELECT 'slot_repeated' AS rule, (SELECT count(*) FROM slot_facts) - count(*) AS violations
       FROM slots
UNION ALL SELECT 'slot_kind', count(*) FROM slots WHERE kind NOT IN ('arg', 'return')
UNION ALL SELECT 'slot_unresolved', count(*) FROM slots WHERE ref_id IS NULL
UNION ALL SELECT 'slot_without_type', count(*)
    FROM slots ANTI JOIN type_facts USING (ref_id) WHERE ref_id IS NOT NULL
UNION ALL SELECT 'slot_without_function', count(*) FROM slots ANTI JOIN fn_facts USING (fn_id)
UNION ALL SELECT 'method_without_impl', count(*)
    FROM fn_facts ANTI JOIN impl_facts USING (impl_id) WHERE item_kind = 'impl_fn'
UNION ALL SELECT 'function_without_module', count(*)
    FROM fn_facts ANTI JOIN type_facts ON ref_id = module_ref_id WHERE item_kind = 'fn'
UNION ALL SELECT 'impl_without_owner', count(*)
    FROM impl_facts ANTI JOIN type_facts ON ref_id = coalesce(trait_ref_id, self_ref_id)
UNION ALL SELECT 'generic_without_scope', count(*)
    FROM (SELECT DISTINCT * FROM generic_facts)
    WHERE if(scope = 'fn', scope_id NOT IN (SELECT fn_id FROM fn_facts),
             scope_id NOT IN (SELECT impl_id FROM impl_facts))
