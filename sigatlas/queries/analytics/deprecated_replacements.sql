-- A live function for each deprecated one, by pairing all functions of one shape.
WITH shaped AS (
    SELECT DISTINCT src_crate, proto_qual, proto, deprecated,
           [owner.lookup_key, ret_decl.lookup_key] || [arg.lookup_key FOR arg IN args] AS shape
    FROM fn_decl WHERE owner IS NOT NULL
)
SELECT retired.src_crate, retired.proto_qual, min(retired.deprecated) AS since,
       count(DISTINCT live.proto) AS n_candidates,
       first(live.proto ORDER BY
             len([n FOR n IN range(least(length(retired.proto), length(live.proto)) + 1)
                  IF left(retired.proto, n) = left(live.proto, n)]) DESC, live.proto) AS replacement
FROM shaped retired
LEFT JOIN (FROM shaped WHERE deprecated IS NULL) live
    ON live.src_crate = retired.src_crate AND live.shape = retired.shape
        AND live.proto <> retired.proto
WHERE retired.deprecated IS NOT NULL GROUP BY ALL
