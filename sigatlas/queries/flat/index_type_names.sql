-- The inverted index from short type name to function.
-- uses: indexed_names
SELECT * EXCLUDE (id) FROM indexed_names
