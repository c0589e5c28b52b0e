-- The first path under which each crate publishes a type.
-- uses: direct_reexports, expand_module_reexports
SELECT crate_symbol, from_type, first(to_type ORDER BY use_seq, child_seq) AS to_type,
       count(*) AS n_candidates
FROM (FROM direct_reexports UNION ALL BY NAME FROM expand_module_reexports)
GROUP BY ALL
