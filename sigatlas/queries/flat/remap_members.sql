-- The members of each variant, under the paths that its crate publishes.
-- uses: prototype_members
SELECT proto_qual, * EXCLUDE (id, proto_qual) FROM prototype_members WHERE via_crate IS NOT NULL
