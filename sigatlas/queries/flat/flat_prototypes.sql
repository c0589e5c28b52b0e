-- The originals and variants that have an owner, by their function's id.
-- uses: slot_texts
SELECT id, via_crate, proto AS symbol,
       concat(min(qual_text) FILTER (kind = 'owner'), '::', proto, '(',
              string_agg(qual_text, ', ' ORDER BY slot_order) FILTER (kind = 'arg'), ')',
              ' -> ' || min(qual_text) FILTER (kind = 'return')) AS qual_symbol,
       concat(min(brief_text) FILTER (kind = 'owner'), '::', proto, '(',
              string_agg(brief_text, ', ' ORDER BY slot_order) FILTER (kind = 'arg'), ')',
              ' -> ' || min(brief_text) FILTER (kind = 'return')) AS brief_symbol
FROM slot_texts JOIN clean_functions USING (id)
GROUP BY id, via_crate, proto HAVING bool_or(kind = 'owner')
