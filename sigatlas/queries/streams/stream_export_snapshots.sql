-- Each crate's current file per dataset, with its numbers of loaded and quarantined files.
-- uses: current_files
SELECT src_crate, dataset, c.file_id, c.written_at AT TIME ZONE 'UTC' AS written_at,
       len(c.records) AS n_records, n_loaded, n_quarantined
FROM (SELECT src_crate, dataset, count(records) AS n_loaded, count(*) - n_loaded AS n_quarantined
      FROM parsed_files WHERE dataset IS NOT NULL GROUP BY src_crate, dataset)
LEFT JOIN current_files c USING (src_crate, dataset)
