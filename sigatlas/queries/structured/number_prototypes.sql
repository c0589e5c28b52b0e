-- The prototypes of the structured catalogue.
-- uses: numbered_records
SELECT record_id AS id, proto AS symbol, proto_qual AS qual_symbol FROM numbered_records
