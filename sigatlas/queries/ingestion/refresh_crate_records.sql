-- One line for every record of the refreshed store.
-- uses: refreshed_fn_decl, refreshed_type_decl, refreshed_import_map
SELECT src_crate, 'fn_decl' AS dataset, proto_qual AS record_key, deprecated AS detail, file_id
FROM refreshed_fn_decl
UNION ALL SELECT src_crate, 'type_decl', lookup_key, decl.symbol, file_id FROM refreshed_type_decl
UNION ALL SELECT src_crate, 'import_map', from_type, to_type, file_id FROM refreshed_import_map
