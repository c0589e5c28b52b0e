-- The groups of crates that depend on each other, in waves with dependencies first.
-- uses: crate_dependencies
WITH RECURSIVE reached(crate, target) AS (
    SELECT crate, crate
    FROM (SELECT src_crate AS crate FROM type_decl UNION SELECT dependency FROM crate_dependencies)
    UNION
    SELECT crate, dependency FROM reached JOIN crate_dependencies ON src_crate = target
), members AS (
    SELECT there.crate, min(there.target) AS group_key, count(*) AS group_size
    FROM reached there JOIN reached back ON back.crate = there.target AND back.target = there.crate
    GROUP BY ALL
), group_edges AS (
    SELECT DISTINCT own.group_key AS source, other.group_key AS target
    FROM crate_dependencies
    JOIN members own ON own.crate = src_crate JOIN members other ON other.crate = dependency
    WHERE source <> target
), waves(group_key, wave) AS (
    SELECT group_key, 0 FROM members
    UNION
    SELECT source, wave + 1 FROM waves JOIN group_edges ON target = group_key
)
SELECT crate, group_key, group_size, max(wave) AS wave
FROM members JOIN waves USING (group_key) GROUP BY ALL
