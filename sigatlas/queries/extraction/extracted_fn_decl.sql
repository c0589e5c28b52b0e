-- The nested function records that the facts describe.
-- uses: assemble_functions
SELECT crate AS src_crate, proto, proto_qual,
       if(return_key IS NULL, NULL, {lookup_key: return_key, generic_args: NULL::TEXT[]})
           AS ret_decl,
       [{sort_order: n::INT, lookup_key: arg, generic_args: NULL::TEXT[]} FOR arg, n IN arg_keys]
           AS args,
       if(owner_key IS NULL, NULL, {lookup_key: owner_key, generic_args: owner_generics}) AS owner,
       deprecated
FROM assemble_functions
