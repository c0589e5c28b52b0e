-- Each return as seen from std.
-- uses: viewed_slots
SELECT proto_qual, category, items FROM viewed_slots WHERE viewpoint = 'std' AND kind = 'return'
