-- The short names that find each prototype, by its function's id.
-- uses: prototype_members
SELECT DISTINCT id, proto_qual, via_crate, symbol, kind, category
FROM prototype_members WHERE kind <> 'owner'
