-- One canonical path for each group of paths that re-exports tie together.
WITH RECURSIVE ties(one, other) AS (
    SELECT from_type, to_type FROM import_map UNION SELECT to_type, from_type FROM import_map
), joined(lookup_key, peer) AS (
    SELECT DISTINCT one, one FROM ties
    UNION SELECT lookup_key, other FROM joined JOIN ties ON one = peer
)
SELECT lookup_key, coalesce(min(peer) FILTER (defining), min(peer)) AS canonical_key,
       count(*) AS group_size
FROM (SELECT *, peer NOT IN (SELECT to_type FROM import_map WHERE from_type <> to_type) AS defining
      FROM joined)
GROUP BY lookup_key
