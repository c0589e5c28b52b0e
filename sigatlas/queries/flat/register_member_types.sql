-- The types that are known only as elements of containers.
-- uses: register_types
SELECT * EXCLUDE (id, origin) FROM register_types WHERE origin = 'element'
