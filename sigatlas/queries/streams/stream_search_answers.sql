-- One answer per search request.
-- uses: search_matches
WITH answers AS (
    SELECT search_id, count(*) AS n_all, count(deprecated) AS n_deprecated,
           min(proto_qual) AS first_match
    FROM search_matches JOIN numbered_records USING (record_id) GROUP BY search_id
)
SELECT request_id, coalesce(n_all, 0) AS n_matches, coalesce(n_all - n_deprecated, 0) AS n_live,
       first_match
FROM distinct_searches LEFT JOIN answers USING (search_id)
