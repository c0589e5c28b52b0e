-- One row and id per key that is declared or is an element.
-- uses: declared_elements
WITH mentions AS (
    SELECT *, 'declared' AS origin FROM declarations
    UNION ALL BY NAME SELECT *, 'element' AS origin FROM declared_elements
), chosen AS (
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY origin, parent_key, item_order) = 1
)
SELECT lookup_key, row_number() OVER (ORDER BY origin, lookup_key) AS id,
       symbol, module_symbol, crate_symbol, origin
FROM chosen
