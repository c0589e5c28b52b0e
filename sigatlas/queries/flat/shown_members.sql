-- The members that are printed, with their qualified spelling.
-- uses: prototype_members
SELECT m.*,
       concat(crate_symbol || '::', module_symbol || '::',
              if(kind = 'owner' AND item_order = 1 AND len(owner_generics) > 0,
                 '<' || array_to_string(owner_generics, ', ') || '>::', ''),
              symbol) AS qual_symbol
FROM prototype_members m JOIN clean_functions USING (id) WHERE NOT is_wrapper
