-- Each argument as seen from std.
-- uses: viewed_slots
SELECT proto_qual, sort_order, category, items
FROM viewed_slots WHERE viewpoint = 'std' AND kind = 'arg'
