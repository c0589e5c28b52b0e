-- Function names and owners with their generic parameters and trait arguments.
-- uses: owned_functions
WITH scopes AS (
    SELECT scope, scope_id,
           list(name ORDER BY pos) FILTER (param_kind <> 'lifetime') AS params,
           '<' || coalesce(string_agg(name, ',' ORDER BY pos) FILTER (param_kind = 'type'),
               '') || '>' AS suffix
    FROM (SELECT DISTINCT * FROM generic_facts) GROUP BY ALL
)
SELECT f.fn_id, f.name || coalesce('<' || array_to_string(own.params, ', ') || '>', '') AS proto,
       f.owner.lookup_key || coalesce(if(f.owner_kind = 'trait', trait.suffix, ''), '')
           AS owner_key,
       f.owner.symbol || coalesce(if(f.owner_kind = 'trait', trait.suffix, ''), '') AS owner_symbol,
       if(f.owner_kind IN ('trait', 'type'), impl.params, NULL) AS owner_generics
FROM owned_functions f
LEFT JOIN scopes own ON own.scope = 'fn' AND own.scope_id = f.fn_id
LEFT JOIN scopes impl ON impl.scope = 'impl' AND impl.scope_id = f.impl_id
LEFT JOIN scopes trait ON trait.scope = 'trait_arg' AND trait.scope_id = f.impl_id
