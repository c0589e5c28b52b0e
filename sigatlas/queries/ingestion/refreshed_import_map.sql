-- The re-exports once the newest files have replaced their crates' stored ones.
-- uses: current_import_map
FROM current_import_map UNION ALL BY NAME SELECT *, crate_symbol AS src_crate FROM import_map
WHERE crate_symbol NOT IN (SELECT src_crate FROM current_files WHERE dataset = 'import_map')
