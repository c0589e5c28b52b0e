-- The key, names and elements of every type reference.
WITH facts AS (
    SELECT DISTINCT ref_id, shape, pos, since, path IS NULL AS is_missing,
           coalesce(path, '????::????***(unknown)***::????***(unknown)***') AS full_path
    FROM type_facts
), refs AS (
    SELECT ref_id, first(shape ORDER BY pos) AS shape, first(since ORDER BY pos) AS since,
           count(*) = 1 AND bool_and(is_missing) AS is_unit,
           list(full_path ORDER BY pos) AS paths,
           list(string_split(full_path, '::')[-1] ORDER BY pos) AS symbols,
           string_split(first(full_path ORDER BY pos), '::') AS parts
    FROM facts GROUP BY ref_id
)
SELECT ref_id, shape,
       CASE shape WHEN 'tuple' THEN '(' || if(is_unit, '', array_to_string(paths, ', ')) || ')'
                  WHEN 'slice' THEN '[' || paths[1] || ']'
                  WHEN 'ptr' THEN '*' || paths[1] ELSE paths[1] END AS lookup_key,
       CASE shape WHEN 'tuple' THEN '(' || if(is_unit, '', array_to_string(symbols, ', ')) || ')'
                  WHEN 'slice' THEN '[' || symbols[1] || ']'
                  WHEN 'ptr' THEN '*' || symbols[1] ELSE symbols[1] END AS symbol,
       if(shape <> 'tuple' AND len(parts) > 2, array_to_string(parts[2:-2], '::'), NULL)
           AS module_symbol,
       if(shape <> 'tuple' AND len(parts) > 1, parts[1], NULL) AS crate_symbol,
       CASE shape WHEN 'tuple' THEN if(is_unit, [], paths)
           WHEN 'slice' THEN paths[1:1] END AS member_keys,
       if(shape = 'tuple', NULL, since) AS since
FROM refs
