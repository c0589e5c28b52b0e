-- Per day, which type names people search for and whether the catalogue has them.
-- uses: listed_elements
WITH asked AS (
    SELECT DISTINCT request_id, (asked_at AT TIME ZONE 'UTC')::DATE AS day,
           unnest(['arg', 'return']) AS kind, unnest([arg_phrase, return_phrase]) AS phrase
    FROM search_requests
)
SELECT day, kind, phrase, count(*) AS n_requests,
       phrase IN (SELECT decl.symbol FROM type_decl
           UNION SELECT symbol FROM listed_elements) AS is_known
FROM asked WHERE phrase IS NOT NULL GROUP BY day, kind, phrase
