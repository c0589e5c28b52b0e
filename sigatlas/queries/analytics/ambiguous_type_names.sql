-- Short names that stand for several different types.
-- uses: register_types
SELECT symbol, count(*) FILTER (defining) AS n_defining,
       count(*) FILTER (NOT defining) AS n_republished,
       count(DISTINCT crate_symbol) FILTER (defining) AS n_crates,
       min(lookup_key) FILTER (defining) AS first_key
FROM (SELECT *, lookup_key NOT IN (SELECT to_type FROM import_map WHERE from_type <> to_type)
    AS defining
      FROM register_types)
WHERE symbol <> '' GROUP BY symbol HAVING n_defining > 1
