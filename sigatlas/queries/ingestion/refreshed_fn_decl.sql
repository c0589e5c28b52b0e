-- The function records once the newest files have replaced their crates' stored ones.
-- uses: current_fn_decl
FROM current_fn_decl UNION ALL BY NAME FROM fn_decl
WHERE src_crate NOT IN (SELECT src_crate FROM current_files WHERE dataset = 'fn_decl')
