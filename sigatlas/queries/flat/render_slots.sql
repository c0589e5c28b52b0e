-- Every slot of every original and variant, in short and in qualified form.
-- uses: slot_texts
SELECT * EXCLUDE (id) FROM slot_texts
