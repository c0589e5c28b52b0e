-- The functions that return Result as seen from std, less their position, which has ties.
-- uses: viewed_signatures
SELECT * EXCLUDE (viewpoint, record_id, return_name)
FROM viewed_signatures WHERE viewpoint = 'std' AND return_name = 'Result'
