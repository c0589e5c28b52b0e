-- The re-export records that the facts describe.
-- uses: first_reexport
SELECT crate_symbol AS src_crate, crate_symbol, from_type, to_type FROM first_reexport
