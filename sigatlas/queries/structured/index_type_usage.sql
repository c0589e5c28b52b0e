-- The index from type id to the functions that take or return the type.
-- uses: slot_contexts
SELECT proto_qual, kind, type_id, category FROM slot_contexts WHERE kind <> 'owner'
