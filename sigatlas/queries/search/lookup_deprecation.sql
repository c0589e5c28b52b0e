-- Every function with the version that deprecates it, if any.
SELECT proto AS symbol, proto_qual AS qual_symbol, deprecated AS since FROM fn_decl
