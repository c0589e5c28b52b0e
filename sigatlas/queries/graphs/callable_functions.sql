-- The round in which each function can first be called, starting from primitives alone.
-- uses: register_types
WITH RECURSIVE functions AS MATERIALIZED (
    SELECT row_number() OVER () AS rule, *,
           list_concat(owner.generic_args,
                       string_split(nullif(regexp_extract(proto, '<(.*)>', 1), ''), ', ')) AS generics
    FROM fn_decl
), function_needs AS (
    SELECT rule, lookup_key AS need
    FROM (SELECT rule, generics, unnest(args).lookup_key AS lookup_key FROM functions)
    LEFT JOIN register_types USING (lookup_key)
    WHERE list_contains(generics, symbol) IS NOT TRUE
), rules AS (
    SELECT rule::TEXT AS rule, ret_decl.lookup_key AS head, 1 AS delay, need
    FROM functions LEFT JOIN function_needs USING (rule) WHERE head IS NOT NULL
    UNION ALL SELECT 'whole', parent_key, 0, lookup_key FROM declared_elements
    UNION ALL SELECT 'in ' || parent_key, lookup_key, 0, parent_key FROM declared_elements
    UNION ALL SELECT 'given', lookup_key, 0, NULL FROM register_types
    WHERE crate_symbol IS NULL AND NOT contains(lookup_key, '***')
        AND lookup_key NOT IN (SELECT parent_key FROM declared_elements)
), available(need, round) USING KEY (need) AS (
    SELECT head, 1 + min(delay) FROM rules WHERE need IS NULL GROUP BY head
    UNION ALL
    SELECT head, min(offered)
    FROM (SELECT head, max(round + delay) AS offered
          FROM rules LEFT JOIN recurring.available USING (need)
          GROUP BY rule, head HAVING count(round) = count(*))
    LEFT JOIN recurring.available known ON known.need = head
    WHERE known.round IS NULL OR offered < known.round GROUP BY head
), outcomes AS (
    SELECT src_crate, proto_qual,
           list(need) FILTER (need IS NOT NULL AND round IS NULL) AS missing,
           CASE WHEN count(round) = count(need) THEN coalesce(max(round), 1) END AS round
    FROM functions LEFT JOIN function_needs USING (rule) LEFT JOIN available USING (need)
    GROUP BY rule, src_crate, proto_qual
)
SELECT src_crate, proto_qual, min(round) AS first_round,
       CASE WHEN first_round IS NULL THEN list_sort(list_distinct(flatten(list(missing))))
            ELSE [] END AS missing_keys
FROM outcomes GROUP BY src_crate, proto_qual
