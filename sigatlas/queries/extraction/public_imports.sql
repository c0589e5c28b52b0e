-- The public imports that are not part of a prelude.
SELECT DISTINCT use_seq, crate, module_path, is_glob, target_kind, target_path
FROM use_facts
WHERE is_public AND NOT contains(coalesce(module_path, ''), 'prelude')
  AND len([value FOR value IN coalesce(attr_values, []) IF contains(value, 'prelude')]) = 0
