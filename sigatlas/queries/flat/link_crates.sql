-- Every original and variant with the numbered crates of its owner.
-- uses: prototype_crates
SELECT proto_qual, via_crate, dense_rank() OVER (ORDER BY crate_symbol) AS crate_id, crate_symbol
FROM prototype_crates
