-- One row per owner, argument and return of each distinct function.
-- uses: function_slots
SELECT proto_qual, kind, slot_order, slot_key AS lookup_key FROM function_slots
