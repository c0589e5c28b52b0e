-- Each function's deprecation, from itself, its owner or its impl block.
-- uses: owned_functions
WITH sourced AS (
    SELECT fn_id,
           CASE WHEN since IS NOT NULL THEN 'function'
                WHEN owner_kind IS NULL OR owner_kind = 'module' THEN NULL
                WHEN owner.since IS NOT NULL THEN 'owner'
                WHEN impl_since IS NOT NULL THEN 'impl' END AS origin,
           CASE origin WHEN 'function' THEN since WHEN 'owner' THEN owner.since
                       WHEN 'impl' THEN impl_since END AS stated
    FROM owned_functions
)
SELECT fn_id,
       CASE WHEN regexp_full_match(stated, '[0-9]+\.[0-9]+\.[0-9]+') THEN stated
            WHEN stated = 'future' THEN 'future...'
            WHEN stated IS NOT NULL THEN 'unknown...' END AS deprecated,
       origin
FROM sourced
