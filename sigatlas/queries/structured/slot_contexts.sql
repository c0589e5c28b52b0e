-- Per function record and kind of slot, every context of the slots' own keys.
-- uses: record_slots, contextual_types
SELECT DISTINCT record_id, proto_qual, kind, id AS type_id, category, symbol
FROM record_slots JOIN contextual_types ON lookup_key = slot_key
