-- Every type that a crate's users can name through its public modules.
WITH RECURSIVE reached(crate, module, depth) USING KEY (crate, module) AS (
    SELECT DISTINCT parent_path, parent_path, 0
    FROM child_facts WHERE is_public AND NOT contains(parent_path, '::')
    UNION ALL
    SELECT DISTINCT r.crate, child_path, r.depth + 1
    FROM reached r JOIN child_facts ON parent_path = r.module AND is_public AND child_kind = 'mod'
    ANTI JOIN recurring.reached known ON known.crate = r.crate AND known.module = child_path
)
SELECT crate, child_path AS type_path, min(depth) AS depth
FROM reached JOIN child_facts ON parent_path = module
WHERE is_public AND child_kind IN ('struct', 'union', 'enum', 'trait', 'alias') GROUP BY ALL
