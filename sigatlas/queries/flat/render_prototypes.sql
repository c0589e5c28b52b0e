-- Every original and variant with its brief and qualified signature.
-- uses: flat_prototypes
SELECT * EXCLUDE (id) FROM flat_prototypes
