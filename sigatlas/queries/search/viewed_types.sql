-- Every context as it is seen from two crates, an unknown one, and '*', which is any crate.
-- uses: link_reexports
WITH sources AS (SELECT *, unnest(['std', 'alloc', 'Std', '*']) AS viewpoint FROM contextual_types),
targets AS (
    SELECT from_type_id, sources.* FROM link_reexports JOIN sources ON id = to_type_id
    WHERE viewpoint = '*' OR coalesce(crate_symbol, viewpoint) = viewpoint
)
SELECT s.viewpoint, s.id AS type_id, coalesce(t.id, s.id) AS mapped_type_id,
       coalesce(t.symbol, s.symbol) AS symbol,
       coalesce(t.module_symbol, s.module_symbol) AS module_symbol,
       coalesce(t.crate_symbol, s.crate_symbol) AS crate_symbol, (t.id IS NULL)::INT AS priority
FROM sources s LEFT JOIN targets t ON t.from_type_id = s.id AND t.viewpoint = s.viewpoint
