-- The re-exports of each crate's newest readable file.
-- uses: current_files
SELECT file_id, src_crate, record ->> 'crate_symbol' AS crate_symbol,
       record ->> 'from_type' AS from_type, record ->> 'to_type' AS to_type
FROM (SELECT file_id, src_crate, unnest(records) AS record
      FROM current_files WHERE dataset = 'import_map')
