-- When each signature entered and left its crate's API.
-- uses: filed_fn_decl
WITH releases AS (
    SELECT file_id, written_at, row_number() OVER in_order AS number,
           lead(written_at) OVER in_order AS superseded_at
    FROM parsed_files WHERE dataset = 'fn_decl' AND records IS NOT NULL
    WINDOW in_order AS (PARTITION BY src_crate ORDER BY written_at, file_id)
), listings AS (
    SELECT *, number - row_number() OVER (PARTITION BY src_crate, proto_qual ORDER BY number) AS run
    FROM (SELECT DISTINCT file_id, src_crate, proto_qual FROM filed_fn_decl)
        JOIN releases USING (file_id)
)
SELECT src_crate, proto_qual, first(file_id ORDER BY number) AS first_file_id,
       min(written_at) AT TIME ZONE 'UTC' AS valid_from,
       last(superseded_at ORDER BY number) AT TIME ZONE 'UTC' AS valid_to,
       count(*)::INT AS n_releases
FROM listings GROUP BY src_crate, proto_qual, run
