-- Re-exports as edges between type ids.
-- uses: contextual_types
SELECT DISTINCT source.id AS from_type_id, target.id AS to_type_id
FROM import_map
JOIN contextual_types source ON source.lookup_key = from_type
JOIN contextual_types target ON target.lookup_key = to_type
