-- Each return as a category and an ordered list of type ids.
-- uses: slot_items
SELECT proto_qual, category, list({id: type_id, item_index: item_index} ORDER BY item_index)
       AS type_ids
FROM slot_items WHERE kind = 'return' GROUP BY record_id, proto_qual, category
