-- The combinations of argument and return type that make up a thousandth of all or more.
-- uses: record_slots
SELECT a.slot_key AS arg_key, r.slot_key AS return_key, count(DISTINCT record_id) AS approx_count
FROM record_slots a JOIN record_slots r USING (record_id)
WHERE a.kind = 'arg' AND r.kind = 'return'
GROUP BY a.slot_key, r.slot_key QUALIFY approx_count * 1000 >= sum(approx_count) OVER ()
