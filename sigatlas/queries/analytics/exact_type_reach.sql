-- The true numbers of slots, signatures and crates that use each key.
-- uses: record_slots
SELECT slot_key AS lookup_key, count(*) AS n_slots, count(DISTINCT proto_qual) AS n_signatures,
       count(DISTINCT src_crate) AS n_crates
FROM record_slots GROUP BY slot_key
