-- Every type that a chain of one-argument functions can make from str.
WITH RECURSIVE calls AS (
    SELECT args[1].lookup_key AS taken, ret_decl.lookup_key AS given, proto_qual FROM fn_decl
    WHERE len(args) = 1 AND deprecated IS NULL
        AND NOT regexp_matches(taken || ' ' || given, '\*\*\*|\{')
), reached(lookup_key, hops, via_signature) USING KEY (lookup_key) AS (
    SELECT 'str', 0, NULL::TEXT
    UNION ALL
    SELECT given, r.hops + 1, min(proto_qual)
    FROM reached r JOIN calls ON taken = r.lookup_key
    ANTI JOIN recurring.reached known ON known.lookup_key = given GROUP BY ALL
)
FROM reached
