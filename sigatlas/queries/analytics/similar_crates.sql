-- Pairs of crates that offer nearly the same function names, by comparing all that share one.
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY src_crate) AS size
    FROM (SELECT DISTINCT src_crate, proto FROM fn_decl) QUALIFY size >= 20
)
SELECT a.src_crate AS crate_a, b.src_crate AS crate_b, count(*) AS n_shared,
       n_shared / (min(a.size + b.size) - n_shared) AS similarity
FROM names a JOIN names b ON a.proto = b.proto AND a.src_crate < b.src_crate
GROUP BY crate_a, crate_b HAVING similarity >= 0.7
