-- Each distinct function once, with its number of copies and a repeatable id.
-- uses: normalize_generics
SELECT row_number() OVER (
           ORDER BY owner_key, proto, proto_qual, array_to_string(owner_generics, ','),
                    deprecated, return_key, array_to_string(arg_keys, ',')) AS id, *
FROM (SELECT * EXCLUDE (src_crate), count(*) AS n_copies FROM normalize_generics GROUP BY ALL)
