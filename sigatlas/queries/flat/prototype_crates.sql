-- The crates among each prototype's owner members, by its function's id.
-- uses: prototype_members
SELECT DISTINCT id, proto_qual, via_crate, crate_symbol
FROM prototype_members WHERE kind = 'owner' AND crate_symbol IS NOT NULL
