-- Each crate's ten most used types.
-- uses: original_members
WITH counted AS (
    SELECT crate_symbol, lookup_key, count(DISTINCT proto_qual) AS n_signatures,
           count(DISTINCT proto_qual) FILTER (kind = 'arg') AS n_taking,
           count(DISTINCT proto_qual) FILTER (kind = 'return') AS n_returning
    FROM original_members WHERE kind <> 'owner' AND NOT is_wrapper AND crate_symbol IS NOT NULL
    GROUP BY ALL
)
SELECT crate_symbol,
       row_number() OVER (PARTITION BY crate_symbol ORDER BY n_signatures DESC, lookup_key)::INT
           AS rank,
       * EXCLUDE (crate_symbol)
FROM counted QUALIFY rank <= 10
