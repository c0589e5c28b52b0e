-- The function records of each crate's newest readable file.
-- uses: filed_fn_decl, current_files
SELECT * EXCLUDE (record_no) FROM filed_fn_decl SEMI JOIN current_files USING (file_id)
