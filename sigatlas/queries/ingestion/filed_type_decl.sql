-- The type records of all readable files.
-- uses: parsed_files
SELECT file_id, record_no::INT AS record_no, src_crate, unnest(from_json(record, '{
    "lookup_key": "TEXT",
    "decl": {
        "symbol": "TEXT", "module_symbol": "TEXT", "crate_symbol": "TEXT",
        "slice_member": [
            {"lookup_key": "TEXT", "symbol": "TEXT",
             "module_symbol": "TEXT", "crate_symbol": "TEXT"}],
        "tuple_members": [
            {"lookup_key": "TEXT", "symbol": "TEXT",
             "module_symbol": "TEXT", "crate_symbol": "TEXT"}],
        "alias": "TEXT", "deprecated": "TEXT"}}'))
FROM (SELECT file_id, src_crate, unnest(records) AS record,
    generate_subscripts(records, 1) AS record_no
      FROM parsed_files WHERE dataset = 'type_decl')
