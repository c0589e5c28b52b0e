-- One record per function, with its qualified signature.
-- uses: attach_generics, inherit_deprecation, resolved_slots
WITH slots AS (
    SELECT fn_id, list(slot_key ORDER BY pos) FILTER (kind = 'arg') AS arg_keys,
           min(slot_key) FILTER (kind = 'return') AS return_key
    FROM resolved_slots GROUP BY fn_id
), heads AS (
    SELECT g.*, f.crate,
           CASE f.owner.shape WHEN 'slice' THEN '[' WHEN 'ptr' THEN '*' ELSE '' END
               || f.owner.crate_symbol || '::' || f.owner.module_symbol || '::' AS opening,
           coalesce(opening || '<' || array_to_string(g.owner_generics, ',') || '>::'
                        || substring(g.owner_key, length(opening) + 1), g.owner_key) AS head
    FROM attach_generics g JOIN owned_functions f USING (fn_id)
)
SELECT fn_id, crate, proto,
       concat(head || '::', proto, '(', array_to_string(slots.arg_keys, ', '), ')',
              ' -> ' || return_key) AS proto_qual,
       owner_key, owner_generics, coalesce(slots.arg_keys, []) AS arg_keys, return_key, deprecated
FROM heads JOIN inherit_deprecation USING (fn_id) LEFT JOIN slots USING (fn_id)
