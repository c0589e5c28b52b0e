-- Per crate, how deprecations build up from version to version.
WITH labels AS (
    SELECT src_crate, proto_qual, deprecated,
           if(regexp_full_match(deprecated, '[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}'),
              try_cast(string_split(deprecated, '.') AS INT[]), NULL) AS numbers
    FROM fn_decl
    QUALIFY row_number() OVER (PARTITION BY src_crate, proto_qual ORDER BY numbers, deprecated) = 1
)
SELECT src_crate, deprecated AS since, count(*) AS n_signatures,
       sum(count(*)) OVER (PARTITION BY src_crate ORDER BY numbers, deprecated)::BIGINT
           AS n_cumulative,
       n_cumulative / sum(count(*)) OVER (PARTITION BY src_crate) AS cumulative_share
FROM labels GROUP BY src_crate, deprecated, numbers QUALIFY deprecated IS NOT NULL
