-- The functions with an argument named Error.
-- uses: slot_contexts
SELECT proto AS symbol, proto_qual AS qual_symbol, deprecated AS since
FROM numbered_records
WHERE record_id IN (SELECT record_id FROM slot_contexts c WHERE kind = 'arg' AND c.symbol = 'Error')
