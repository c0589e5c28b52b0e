-- The versions that deprecate each prototype, by its function's id.
-- uses: function_variants, deprecation_versions
SELECT DISTINCT f.id, f.proto_qual, p.via_crate, v.id AS deprecated_id, v.since
FROM (SELECT id, via_crate FROM function_variants UNION ALL SELECT id, NULL FROM clean_functions) p
JOIN clean_functions f ON f.id = p.id
JOIN fn_decl twin ON twin.owner.lookup_key = f.owner_key AND twin.proto_qual = f.proto_qual
JOIN deprecation_versions v ON v.since = twin.deprecated
