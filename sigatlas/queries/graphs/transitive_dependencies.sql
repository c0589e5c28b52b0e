-- How far each crate's dependencies reach, and how many crates rest on it.
-- uses: crate_dependencies
WITH RECURSIVE reached(crate, target, hops) USING KEY (crate, target) AS (
    SELECT src_crate, dependency, 1 FROM crate_dependencies
    UNION ALL
    SELECT DISTINCT r.crate, dependency, r.hops + 1
    FROM reached r JOIN crate_dependencies ON src_crate = r.target
    ANTI JOIN recurring.reached known ON known.crate = r.crate AND known.target = dependency
), crates(crate) AS (SELECT src_crate FROM type_decl
    UNION SELECT dependency FROM crate_dependencies)
SELECT c.crate, count(*) FILTER (hops = 1) AS n_direct,
       count(*) FILTER (target <> c.crate) AS n_dependencies,
       (SELECT count(*) FROM reached back WHERE back.target = c.crate AND back.crate <> c.crate)
           AS n_dependents,
       coalesce(max(hops) FILTER (target <> c.crate), 0) AS max_hops,
       count(*) FILTER (target = c.crate) > 0 AS in_cycle
FROM crates c LEFT JOIN reached r ON r.crate = c.crate GROUP BY c.crate
