-- Every argument and the first return of each function, with its type if that is known.
-- uses: describe_types
SELECT s.fn_id, s.kind, s.pos, t.*,
       coalesce(t.lookup_key, '????::????***(unknown)***::????***(unknown)***') AS slot_key
FROM (SELECT DISTINCT * FROM slot_facts WHERE kind IN ('arg', 'return')) s
LEFT JOIN describe_types t ON t.ref_id = s.ref_id
QUALIFY s.kind = 'arg' OR s.pos = min(s.pos) OVER (PARTITION BY s.fn_id, s.kind)
