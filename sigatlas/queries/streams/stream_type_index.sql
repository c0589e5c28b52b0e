-- The number of signatures under each entry of the type-name index.
-- uses: original_members
SELECT symbol, kind, category, count(DISTINCT proto_qual) AS n_signatures
FROM original_members WHERE kind <> 'owner' GROUP BY ALL
