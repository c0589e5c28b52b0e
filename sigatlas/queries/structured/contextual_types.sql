-- An id for each type standing alone, and one for each container that holds it.
-- uses: register_types
SELECT row_number() OVER (ORDER BY lookup_key, parent_key NULLS FIRST) AS id,
       lookup_key, parent_key, category, symbol, module_symbol, crate_symbol
FROM (SELECT lookup_key, parent_key, category FROM declared_elements
      UNION SELECT lookup_key, NULL, 'nominal' FROM declarations)
JOIN register_types USING (lookup_key)
