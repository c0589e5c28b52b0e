-- Every pair of a search and a function record that it matches in the structured catalogue.
-- uses: distinct_searches, slot_contexts
WITH terms AS (
    SELECT DISTINCT record_id, kind, category, unnest([symbol, NULL]) AS phrase FROM slot_contexts
), searches AS (SELECT DISTINCT * EXCLUDE (request_id, asked_at, crate) FROM distinct_searches),
pairs AS MATERIALIZED (
    SELECT record_id, a.phrase AS taken, a.category AS taken_as, r.phrase AS given,
           r.category AS given_as
    FROM terms a JOIN terms r USING (record_id) WHERE a.kind = 'arg' AND r.kind = 'return'
)
SELECT DISTINCT search_id, record_id
FROM pairs JOIN searches
    ON taken IS NOT DISTINCT FROM arg_phrase AND given IS NOT DISTINCT FROM return_phrase
WHERE taken_as IN ('nominal', arg_cat1, arg_cat2) AND given_as IN ('nominal', ret_cat1, ret_cat2)
