-- Each argument as a category and an ordered list of type ids.
-- uses: slot_items
SELECT proto_qual, sort_order, category,
       list({id: type_id, item_index: item_index} ORDER BY item_index) AS type_ids
FROM slot_items WHERE kind = 'arg' GROUP BY record_id, proto_qual, sort_order, category
