-- Signatures taken apart into slots and their elements.
-- uses: original_members
SELECT * EXCLUDE (id) FROM original_members
