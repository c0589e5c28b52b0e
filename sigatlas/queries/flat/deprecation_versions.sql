-- The deprecation versions, numbered in text order.
SELECT row_number() OVER (ORDER BY deprecated) AS id, deprecated AS since
FROM fn_decl WHERE deprecated IS NOT NULL GROUP BY deprecated
