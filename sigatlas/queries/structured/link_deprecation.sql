-- Each deprecated function with the id of its version.
-- uses: deprecation_versions
SELECT proto_qual, id AS deprecated_id FROM fn_decl JOIN deprecation_versions ON since = deprecated
