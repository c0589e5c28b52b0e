-- The elements of each slice and tuple declaration.
-- uses: declarations
SELECT lookup_key AS parent_key, category, generate_subscripts(elements, 1)::INT AS item_order,
       unnest(elements, max_depth := 2)
FROM declarations
