-- The flat prototypes that take u8, alone or in a slice, and return Result.
-- uses: flat_prototypes, indexed_names
WITH found AS (
    SELECT id, via_crate FROM indexed_names GROUP BY id, via_crate
    HAVING bool_or(kind = 'arg' AND symbol = 'u8' AND category IN ('nominal', 'slice'))
       AND bool_or(kind = 'return' AND symbol = 'Result' AND category = 'nominal')
)
SELECT p.via_crate, qual_symbol, brief_symbol
FROM flat_prototypes p JOIN found f ON f.id = p.id AND f.via_crate IS NOT DISTINCT FROM p.via_crate
