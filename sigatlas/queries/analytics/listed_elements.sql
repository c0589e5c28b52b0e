-- The elements that any record lists for a key.
SELECT src_crate, lookup_key AS parent_key,
       unnest(coalesce(decl.slice_member, decl.tuple_members), max_depth := 2)
FROM type_decl
