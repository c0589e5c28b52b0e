-- The answers to the four example searches, less their positions, which have ties.
-- uses: viewed_signatures
WITH searches(search_no, viewpoint, taken, given, given_as) AS (
    VALUES (1, 'std', NULL, 'Result', ['nominal']), (2, 'alloc', 'Easel', NULL, ['nominal']),
           (3, '*', 'str', NULL, ['nominal', 'slice', 'tuple']),
           (4, 'Std', '[u8]', NULL, ['nominal'])
), matches AS (
    SELECT DISTINCT search_no, viewpoint, record_id
    FROM slot_contexts a JOIN slot_contexts r USING (record_id), searches
    WHERE a.kind = 'arg' AND a.symbol = coalesce(taken, a.symbol) AND a.category = 'nominal'
        AND r.kind = 'return' AND r.symbol = coalesce(given, r.symbol) AND r.category IN given_as
)
SELECT search_no, v.* EXCLUDE (viewpoint, record_id, return_name)
FROM matches JOIN viewed_signatures v USING (viewpoint, record_id)
