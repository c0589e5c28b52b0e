-- The contexts that each argument and return is stored as.
-- uses: record_slots, contextual_types
WITH items AS (
    SELECT d.lookup_key AS slot_key, d.category, c.id AS type_id, 0 AS item_index
    FROM declarations d JOIN contextual_types c USING (lookup_key)
    WHERE d.category = 'nominal' AND c.parent_key IS NULL
    UNION ALL SELECT parent_key, e.category, c.id, if(e.category = 'tuple', item_order, 0)
    FROM declared_elements e JOIN contextual_types c USING (lookup_key, parent_key)
)
FROM record_slots JOIN items USING (slot_key) WHERE kind <> 'owner'
