-- Each type context with its numbered crate.
-- uses: contextual_types
SELECT id AS type_id, dense_rank() OVER (ORDER BY crate_symbol) AS crate_id, crate_symbol
FROM contextual_types WHERE crate_symbol IS NOT NULL
