-- The blank search, less its positions, which have ties.
-- uses: viewed_signatures
SELECT * EXCLUDE (viewpoint, record_id, return_name) FROM viewed_signatures WHERE viewpoint = '*'
