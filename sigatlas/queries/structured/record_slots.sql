-- The present slots of every function record.
-- uses: numbered_records
FROM (
    SELECT record_id, src_crate, proto_qual, deprecated,
           unnest([{kind: 'owner', sort_order: 1, slot_key: owner.lookup_key},
                   {kind: 'return', sort_order: 1, slot_key: ret_decl.lookup_key}]
                  || [{kind: 'arg', sort_order: a.sort_order, slot_key: a.lookup_key}
                      FOR a IN args],
                  max_depth := 2)
    FROM numbered_records
) WHERE slot_key IS NOT NULL
