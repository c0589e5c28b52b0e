-- Up to three type names within one edit of each unknown phrase, by trying all of similar length.
WITH names AS (
    SELECT decl.symbol AS suggestion, count(DISTINCT lookup_key) AS n_keys,
           translate(trim(suggestion, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS known
    FROM type_decl GROUP BY suggestion
), phrases AS (
    SELECT DISTINCT phrase,
           translate(trim(phrase, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS typed
    FROM (SELECT unnest([arg_phrase, return_phrase]) AS phrase FROM search_requests)
    WHERE phrase NOT IN (SELECT suggestion FROM names)
), comparable AS MATERIALIZED (
    -- levenshtein counts bytes here, and one character has up to four.
    FROM phrases JOIN names ON abs(length(typed) - length(known)) <= 1
    WHERE typed <> '' AND known <> '' AND levenshtein(typed, known) <= 4
), near AS (
    SELECT *, (typed <> known)::INT AS distance FROM comparable
    WHERE len([i FOR i IN range(length(typed) + 1)
               IF left(typed, i) = left(known, i)
                  AND (substring(typed, i + 2) IN (substring(known, i + 1), substring(known, i + 2))
                       OR substring(typed, i + 1) = substring(known, i + 2))]) > 0
)
SELECT phrase,
       row_number() OVER (PARTITION BY phrase ORDER BY distance, n_keys DESC, suggestion)::INT
           AS rank,
       suggestion, distance, n_keys
FROM near QUALIFY rank <= 3
