-- One line for every record in the crates' files.
-- uses: assemble_functions, collect_types
SELECT crate, 'fn_decl' AS dataset, proto_qual AS record_key, deprecated AS detail
FROM assemble_functions
UNION ALL SELECT crate, 'type_decl', lookup_key, symbol FROM collect_types
UNION ALL SELECT crate_symbol, 'import_map', from_type, to_type FROM first_reexport
