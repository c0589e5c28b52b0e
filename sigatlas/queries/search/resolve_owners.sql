-- Each function's owner as seen from std.
-- uses: viewed_owners
SELECT proto_qual, symbol, module_symbol, crate_symbol, generic_args
FROM numbered_records LEFT JOIN (FROM viewed_owners WHERE viewpoint = 'std') USING (record_id)
