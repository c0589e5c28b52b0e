-- The owner of each function record, from each viewpoint where it is visible.
-- uses: viewed_types, slot_contexts
SELECT viewpoint, record_id, v.symbol, module_symbol, crate_symbol,
       coalesce(owner.generic_args, []) AS generic_args
FROM slot_contexts JOIN viewed_types v USING (type_id) JOIN numbered_records USING (record_id)
WHERE kind = 'owner' AND (viewpoint = '*' OR coalesce(crate_symbol, viewpoint) = viewpoint)
QUALIFY row_number() OVER (
    PARTITION BY viewpoint, record_id ORDER BY priority DESC, mapped_type_id) = 1
