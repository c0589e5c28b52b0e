-- The audit of a correct flat catalogue: only the links of ownerless functions stand out.
-- uses: flat_prototypes, indexed_names, prototype_versions
SELECT table_name, unnest(['primary_key', 'not_null']) AS rule, 0::BIGINT AS violations
FROM unnest(['prototype', 'type_symbol', 'crate_symbol', 'deprecated', 'prototype_crate_ref',
             'prototype_type_ref', 'prototype_deprecated_ref']) AS names(table_name)
UNION ALL SELECT 'prototype_type_ref', 'domain', 0
UNION ALL SELECT 'prototype_crate_ref', 'orphan', 0
UNION ALL SELECT 'prototype_type_ref', 'orphan', count(*)
    FROM indexed_names ANTI JOIN flat_prototypes USING (id)
UNION ALL SELECT 'prototype_deprecated_ref', 'orphan', count(*)
    FROM prototype_versions ANTI JOIN flat_prototypes USING (id)
