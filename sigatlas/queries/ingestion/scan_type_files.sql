-- Every type record of every readable file, flattened.
-- uses: filed_type_decl
SELECT file_id, record_no, src_crate, lookup_key, decl.symbol, decl.module_symbol,
       decl.crate_symbol, decl.alias, decl.deprecated, decl.slice_member[1].lookup_key AS slice_key,
       [element.lookup_key FOR element IN decl.tuple_members] AS tuple_keys
FROM filed_type_decl
