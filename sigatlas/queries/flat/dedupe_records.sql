-- Each distinct type record once, with its number of copies.
SELECT lookup_key, decl, count(*) AS n_copies FROM type_decl GROUP BY ALL
