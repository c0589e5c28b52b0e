-- For each function, the crates that publish any of its types under another path.
-- uses: function_variants
SELECT * EXCLUDE (id) FROM function_variants
