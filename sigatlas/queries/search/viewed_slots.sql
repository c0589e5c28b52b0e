-- Each argument and return as a list of named types, from each viewpoint.
-- uses: viewed_types, slot_items
WITH shown AS (
    FROM viewed_types
    QUALIFY mapped_type_id = min(mapped_type_id) OVER (PARTITION BY viewpoint, type_id)
)
SELECT viewpoint, record_id, proto_qual, kind, sort_order, category,
       list({'index': item_index, symbol: symbol, module_symbol: module_symbol,
             crate_symbol: crate_symbol} ORDER BY item_index) AS items
FROM slot_items JOIN shown USING (type_id) GROUP BY ALL
