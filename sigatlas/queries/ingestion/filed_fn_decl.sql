-- The function records of all readable files.
-- uses: parsed_files
SELECT file_id, record_no::INT AS record_no, src_crate, unnest(from_json(record, '{
    "proto": "TEXT", "proto_qual": "TEXT",
    "ret_decl": {"lookup_key": "TEXT", "generic_args": ["TEXT"]},
    "args": [{"sort_order": "INT", "lookup_key": "TEXT", "generic_args": ["TEXT"]}],
    "owner": {"lookup_key": "TEXT", "generic_args": ["TEXT"]}, "deprecated": "TEXT"}'))
FROM (SELECT file_id, src_crate, unnest(records) AS record,
    generate_subscripts(records, 1) AS record_no
      FROM parsed_files WHERE dataset = 'fn_decl')
