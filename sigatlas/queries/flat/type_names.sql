-- The dictionary of searchable short type names.
-- uses: prototype_members
SELECT symbol, row_number() OVER (ORDER BY symbol) AS id, count(DISTINCT lookup_key) AS n_keys
FROM prototype_members WHERE kind <> 'owner' GROUP BY symbol
