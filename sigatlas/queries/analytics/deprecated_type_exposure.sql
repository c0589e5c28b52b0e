-- Live functions that take or return a deprecated type.
-- uses: slot_uses
SELECT src_crate, proto_qual, lookup_key, since, bool_or(kind = 'arg') AS as_argument,
       bool_or(kind = 'return') AS as_return
FROM slot_uses
JOIN (SELECT lookup_key, min(decl.deprecated) AS since FROM type_decl GROUP BY ALL)
    ON lookup_key = used_key
WHERE deprecated IS NULL AND since IS NOT NULL AND kind <> 'owner'
GROUP BY ALL
