-- Per crate, how much of its API the extractor could not resolve.
-- uses: record_slots
WITH flagged AS (
    SELECT src_crate, owner IS NULL AS ownerless,
           record_id IN (SELECT record_id FROM record_slots WHERE contains(slot_key, '***'))
               AS unresolved,
           record_id IN (SELECT record_id FROM record_slots
                         WHERE regexp_matches(slot_key, '\{(BareFn|DynTrait|ImplTrait)\}'))
                             AS opaque
    FROM numbered_records
)
SELECT src_crate, count(*) AS n_records, count(*) FILTER (unresolved) AS n_unresolved,
       count(*) FILTER (opaque) AS n_opaque, count(*) FILTER (ownerless) AS n_ownerless,
       avg((NOT (unresolved OR opaque OR ownerless))::INT) AS resolved_share
FROM flagged GROUP BY src_crate
