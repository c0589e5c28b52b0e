-- The path that each import of a single type publishes.
-- uses: public_imports
SELECT use_seq, crate AS crate_symbol, target_path AS from_type,
       concat_ws('::', crate, module_path, string_split(target_path, '::')[-1]) AS to_type
FROM public_imports
WHERE NOT is_glob AND target_path IS NOT NULL
  AND target_kind IN ('struct', 'union', 'enum', 'trait', 'alias')
