-- Each export file once, with its records as JSON values if its body is a complete array.
-- Field types are not checked here; the tests cover those with files of their own.
SELECT file_id, written_at, string_split(path, '/')[-2] AS src_crate,
       nullif(regexp_extract(path, '/(fn_decl|type_decl|import_map)\.json$', 1), '') AS dataset,
       CASE WHEN dataset IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^\s*\[')
            THEN json_extract(try_cast(body AS JSON), '$[*]') END AS records
FROM (SELECT DISTINCT * FROM export_files)
