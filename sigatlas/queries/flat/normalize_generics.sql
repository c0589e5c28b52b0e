-- Every function record in flat form, with an empty list where it has no generics.
SELECT src_crate, proto, proto_qual, owner.lookup_key AS owner_key,
       coalesce(owner.generic_args, []) AS owner_generics, ret_decl.lookup_key AS return_key,
       [arg.lookup_key FOR arg IN args] AS arg_keys, deprecated
FROM fn_decl
