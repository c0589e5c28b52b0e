-- Every path under which chains of re-exports publish a type.
WITH RECURSIVE reached(source_key, published_key, hops) USING KEY (source_key, published_key) AS (
    SELECT DISTINCT from_type, to_type, 1 FROM import_map
    UNION ALL
    SELECT DISTINCT r.source_key, to_type, r.hops + 1
    FROM reached r JOIN import_map ON from_type = r.published_key
    ANTI JOIN recurring.reached known
        ON known.source_key = r.source_key AND known.published_key = to_type
)
FROM reached WHERE source_key <> published_key
