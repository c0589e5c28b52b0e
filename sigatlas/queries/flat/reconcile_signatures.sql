-- How each rendered signature compares with the spelling in its record.
-- uses: flat_prototypes
WITH lost AS (
    SELECT id, count(*) AS n FROM function_slots
    WHERE slot_key NOT IN (SELECT lookup_key FROM declarations WHERE alias IS NULL) GROUP BY id
)
SELECT proto_qual, qual_symbol, coalesce(n, 0)::INT AS lost_slots,
       CASE WHEN qual_symbol IS NULL THEN 'dropped' WHEN n > 0 THEN 'lost_slots'
            WHEN qual_symbol = proto_qual THEN 'same'
            WHEN replace(qual_symbol, ' ', '') = replace(proto_qual, ' ', '') THEN 'spacing'
            ELSE 'respelled' END AS verdict
FROM clean_functions
LEFT JOIN (FROM flat_prototypes WHERE via_crate IS NULL) USING (id)
LEFT JOIN lost USING (id)
