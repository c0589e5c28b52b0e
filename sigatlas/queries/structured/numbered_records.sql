-- Every function record, repeats included, with a number of its own.
SELECT row_number() OVER (ORDER BY owner.lookup_key, proto, proto_qual, f) AS record_id, *
FROM fn_decl f
