-- Every original and variant with the versions that deprecate it.
-- uses: prototype_versions
SELECT * EXCLUDE (id) FROM prototype_versions
