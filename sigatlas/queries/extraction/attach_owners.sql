-- The trait, type or module that owns each function.
-- uses: owned_functions
SELECT fn_id, crate, name, owner_kind, owner.lookup_key AS owner_key, owner.symbol AS owner_symbol,
       owner.module_symbol AS owner_module, owner.crate_symbol AS owner_crate
FROM owned_functions
