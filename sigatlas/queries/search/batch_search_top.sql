-- The five shortest matching signatures of the flat catalogue for every request.
-- uses: distinct_searches, flat_prototypes, indexed_names, prototype_crates
WITH terms AS (
    SELECT DISTINCT id, [via_crate] AS via, kind, category, unnest([symbol, NULL]) AS phrase
    FROM indexed_names
), scopes AS (
    SELECT id, [via_crate] AS via, crate_symbol FROM prototype_crates
    UNION ALL SELECT id, [via_crate], NULL FROM flat_prototypes
), pairs AS MATERIALIZED (
    SELECT qual_symbol, crate_symbol, a.phrase AS taken, a.category AS taken_as,
           r.phrase AS given, r.category AS given_as
    FROM (SELECT id, [via_crate] AS via, qual_symbol FROM flat_prototypes)
    JOIN scopes USING (id, via) JOIN terms a USING (id, via) JOIN terms r USING (id, via)
    WHERE a.kind = 'arg' AND r.kind = 'return'
), matches AS (
    SELECT DISTINCT search_id, crate, qual_symbol
    FROM pairs JOIN (SELECT DISTINCT * EXCLUDE (request_id, asked_at) FROM distinct_searches)
        ON taken IS NOT DISTINCT FROM arg_phrase AND given IS NOT DISTINCT FROM return_phrase
       AND crate_symbol IS NOT DISTINCT FROM crate
    WHERE taken_as IN ('nominal', arg_cat1, arg_cat2)
        AND given_as IN ('nominal', ret_cat1, ret_cat2)
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY search_id, crate ORDER BY length(qual_symbol), qual_symbol)::INT AS rank
    FROM matches QUALIFY rank <= 5
)
SELECT request_id, rank, qual_symbol
FROM distinct_searches s
JOIN ranked r ON r.search_id = s.search_id AND r.crate IS NOT DISTINCT FROM s.crate
