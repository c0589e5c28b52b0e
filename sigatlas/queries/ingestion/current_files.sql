-- The newest readable file of each crate and dataset.
-- uses: parsed_files
SELECT * FROM parsed_files WHERE records IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY src_crate, dataset ORDER BY written_at DESC, file_id DESC) = 1
