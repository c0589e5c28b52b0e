-- Every function with a declared argument and return, nested, from each viewpoint.
-- uses: viewed_owners, viewed_slots
WITH found AS (
    SELECT record_id, min(symbol) FILTER (kind = 'return') AS return_name,
           unnest(['std', 'alloc', 'Std', '*']) AS viewpoint
    FROM slot_contexts WHERE category = 'nominal'
    GROUP BY record_id HAVING bool_or(kind = 'arg') AND bool_or(kind = 'return')
), slots AS (
    SELECT viewpoint, record_id,
           list({items: items, category: category, sort_order: sort_order} ORDER BY sort_order)
               FILTER (kind = 'arg') AS arguments,
           first({items: items, category: category}) FILTER (kind = 'return') AS result
    FROM viewed_slots GROUP BY ALL
)
SELECT viewpoint, record_id, return_name, proto AS symbol, proto_qual AS qual_symbol,
       {symbol: o.symbol, module_symbol: o.module_symbol, crate_symbol: o.crate_symbol,
        generic_args: o.generic_args} AS owner,
       arguments AS args, {items: result.items, category: result.category} AS "returns",
       deprecated AS since
FROM found JOIN numbered_records USING (record_id)
LEFT JOIN viewed_owners o USING (viewpoint, record_id) LEFT JOIN slots USING (viewpoint, record_id)
