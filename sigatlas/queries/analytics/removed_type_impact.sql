-- The types that new releases dropped, and how many foreign signatures still use them.
-- uses: current_type_decl, slot_uses
WITH removed AS (
    SELECT src_crate, lookup_key FROM type_decl
    WHERE decl.crate_symbol = src_crate
      AND src_crate IN (SELECT src_crate FROM current_files WHERE dataset = 'type_decl')
    EXCEPT SELECT src_crate, lookup_key FROM current_type_decl
), users AS (SELECT DISTINCT src_crate, proto_qual, used_key FROM slot_uses)
SELECT r.src_crate, r.lookup_key, count(u.proto_qual) AS n_signatures,
       count(DISTINCT u.src_crate) AS n_crates
FROM removed r LEFT JOIN users u ON u.used_key = r.lookup_key AND u.src_crate <> r.src_crate
GROUP BY ALL
