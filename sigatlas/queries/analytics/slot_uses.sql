-- The keys that each slot uses: its own, and those of its elements.
-- uses: record_slots, listed_elements
SELECT *, slot_key AS used_key FROM record_slots
UNION SELECT s.*, e.lookup_key
FROM record_slots s
JOIN (SELECT DISTINCT parent_key, lookup_key FROM listed_elements) e ON parent_key = slot_key
