-- Every type as std publishes it, or as itself where it does not.
-- uses: viewed_types
SELECT * EXCLUDE (viewpoint) FROM viewed_types WHERE viewpoint = 'std'
