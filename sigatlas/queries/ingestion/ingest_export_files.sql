-- What becomes of each export file.
-- uses: parsed_files
SELECT file_id, src_crate, dataset,
       CASE WHEN dataset IS NULL THEN 'ignored' WHEN records IS NULL THEN 'quarantined'
            ELSE 'loaded' END AS status,
       len(records) AS n_records
FROM parsed_files
