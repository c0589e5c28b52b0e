-- Each function with the type ids and generics of its owner.
-- uses: contextual_types
SELECT proto_qual, id AS owner_type_id, coalesce(owner.generic_args, []) AS generic_args
FROM fn_decl JOIN contextual_types ON lookup_key = owner.lookup_key
