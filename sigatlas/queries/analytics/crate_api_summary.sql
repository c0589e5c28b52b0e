-- One overview row per crate.
SELECT src_crate AS crate, count(proto) AS n_records, count(DISTINCT proto_qual) AS n_signatures,
       count(DISTINCT proto_qual) FILTER (deprecated IS NOT NULL) AS n_deprecated,
       count(DISTINCT owner.lookup_key) AS n_owners, max(len(args))::INT AS max_args,
       count(DISTINCT lookup_key) AS n_types,
       count(DISTINCT lookup_key) FILTER (decl.crate_symbol = src_crate) AS n_own_types,
       count(DISTINCT from_type) AS n_reexports
FROM (FROM fn_decl UNION ALL BY NAME FROM type_decl
      UNION ALL BY NAME SELECT crate_symbol AS src_crate, from_type FROM import_map)
GROUP BY src_crate
