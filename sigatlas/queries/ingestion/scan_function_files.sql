-- Every function record of every readable file, flattened.
-- uses: filed_fn_decl
SELECT file_id, record_no, src_crate, proto, proto_qual, owner.lookup_key AS owner_key,
       owner.generic_args AS owner_generics, ret_decl.lookup_key AS return_key,
       [arg.lookup_key FOR arg IN list_sort(args)] AS arg_keys, deprecated
FROM filed_fn_decl
