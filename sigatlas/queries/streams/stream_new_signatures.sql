-- The signatures that any readable file adds to the stored API.
-- uses: filed_fn_decl
SELECT *, src_crate NOT IN (SELECT src_crate FROM fn_decl) AS is_new_crate
FROM (SELECT src_crate, proto_qual FROM filed_fn_decl
    EXCEPT SELECT src_crate, proto_qual FROM fn_decl)
