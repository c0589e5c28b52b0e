-- The qualified spelling of every member that an original or a variant shows.
-- uses: shown_members
SELECT proto_qual, via_crate, kind, slot_order, category, item_order, qual_symbol FROM shown_members
