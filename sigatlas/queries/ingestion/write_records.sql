-- One line for every record of the three record tables.
SELECT src_crate, 'fn_decl' AS dataset, proto_qual AS record_key, deprecated AS detail FROM fn_decl
UNION ALL SELECT src_crate, 'type_decl', lookup_key, decl.symbol FROM type_decl
UNION ALL SELECT crate_symbol, 'import_map', from_type, to_type FROM import_map
