-- The short and the qualified text of each slot, by its function's id.
-- uses: shown_members
WITH joined AS (
    SELECT id, proto_qual, via_crate, kind, slot_order,
           CASE category WHEN 'slice' THEN ['[', ']'] WHEN 'tuple' THEN ['(', ')'] END AS marks,
           string_agg(symbol, ', ' ORDER BY item_order) AS brief,
           string_agg(qual_symbol, ', ' ORDER BY item_order) AS qualified
    FROM shown_members GROUP BY ALL
)
SELECT id, proto_qual, via_crate, kind, slot_order, concat(marks[1], brief, marks[2]) AS brief_text,
       concat(marks[1], qualified, marks[2]) AS qual_text
FROM joined
