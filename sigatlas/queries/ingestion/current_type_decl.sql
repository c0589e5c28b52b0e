-- The type records of each crate's newest readable file.
-- uses: filed_type_decl, current_files
SELECT * EXCLUDE (record_no) FROM filed_type_decl SEMI JOIN current_files USING (file_id)
