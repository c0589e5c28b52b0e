-- The number of matches, in all and with an owner in the asking crate, for every request.
-- uses: search_matches, link_reexports
WITH owned AS (
    SELECT search_id, owner.lookup_key AS owner_key, count(*) AS n
    FROM search_matches JOIN numbered_records USING (record_id) GROUP BY ALL
), homes AS (SELECT DISTINCT lookup_key, crate_symbol AS home FROM contextual_types),
owners AS (
    SELECT s.lookup_key AS owner_key, s.home,
           coalesce(list(t.home) FILTER (t.lookup_key IS NOT NULL), []) AS target_homes
    FROM homes s LEFT JOIN import_map ON from_type = s.lookup_key
    LEFT JOIN homes t ON t.lookup_key = to_type GROUP BY ALL
), judged AS (
    SELECT search_id, crate, n, o.owner_key IS NOT NULL AS has_context,
           [coalesce(target, home) FOR target IN target_homes
            IF crate IS NULL OR coalesce(target, crate) = crate] AS reexported,
           if(len(reexported) > 0, reexported, [home]) AS shown
    FROM (SELECT DISTINCT search_id, crate FROM distinct_searches)
    JOIN owned USING (search_id) LEFT JOIN owners o ON o.owner_key = owned.owner_key
), totals AS (
    SELECT search_id, crate, sum(n) AS n_all,
           sum(n) FILTER (has_context AND
               len([1 FOR seen IN shown IF crate IS NULL OR coalesce(seen, crate) = crate]) > 0)
                   AS n_seen
    FROM judged GROUP BY ALL
)
SELECT request_id, coalesce(n_all, 0)::BIGINT AS n_matches,
       coalesce(n_seen, 0)::BIGINT AS n_in_crate
FROM distinct_searches s
LEFT JOIN totals t ON t.search_id = s.search_id AND t.crate IS NOT DISTINCT FROM s.crate
