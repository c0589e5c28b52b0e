-- The type records once the newest files have replaced their crates' stored ones.
-- uses: current_type_decl
FROM current_type_decl UNION ALL BY NAME FROM type_decl
WHERE src_crate NOT IN (SELECT src_crate FROM current_files WHERE dataset = 'type_decl')
