-- What each re-extracted crate added, removed, deprecated and revived.
-- uses: current_fn_decl
WITH stored AS (
    SELECT src_crate, coalesce(owner.lookup_key, '') AS owner_key, proto, proto_qual,
           count(deprecated) > 0 AS was
    FROM fn_decl WHERE src_crate IN (SELECT src_crate FROM current_files WHERE dataset = 'fn_decl')
    GROUP BY ALL
), newest AS (
    SELECT src_crate, coalesce(owner.lookup_key, '') AS owner_key, proto, proto_qual,
           count(deprecated) > 0 AS now
    FROM current_fn_decl GROUP BY ALL
)
SELECT src_crate, owner_key, proto, count(*) FILTER (was IS NULL) AS n_added,
       count(*) FILTER (now IS NULL) AS n_removed,
       count(*) FILTER (now AND NOT was) AS n_deprecated,
       count(*) FILTER (was AND NOT now) AS n_revived, n_removed > 0 AS is_breaking
FROM stored FULL JOIN newest USING (src_crate, owner_key, proto, proto_qual)
GROUP BY src_crate, owner_key, proto HAVING n_added + n_removed + n_deprecated + n_revived > 0
