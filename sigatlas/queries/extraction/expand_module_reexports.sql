-- The paths that globs and imports of whole modules publish.
-- uses: public_imports
SELECT DISTINCT use_seq, child_seq, crate AS crate_symbol, child_path AS from_type,
       concat(crate,
              if(is_glob, '::' || module_path,
                 substring(target_path, length(string_split(target_path, '::')[1]) + 1)),
              '::', string_split(child_path, '::')[-1]) AS to_type
FROM public_imports JOIN child_facts ON parent_path = target_path
WHERE target_kind = 'mod' AND string_split(target_path, '::')[1] <> crate
  AND is_public AND child_kind IN ('struct', 'union', 'enum', 'trait', 'alias')
