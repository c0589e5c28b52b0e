-- Each type context with its numbered module.
-- uses: contextual_types
SELECT id AS type_id, dense_rank() OVER (ORDER BY module_symbol) AS module_id, module_symbol
FROM contextual_types WHERE module_symbol IS NOT NULL
