-- Blank mechanic and shop names defaulted; shop street merged.
SELECT inspection_item_id, CASE WHEN (mechanic_name IS NULL OR regexp_matches(mechanic_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) THEN 'Default Co' ELSE mechanic_name END AS mechanic_name, CASE WHEN (shop_name IS NULL OR regexp_matches(shop_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) THEN 'Default Co' ELSE shop_name END AS shop_name,
       COALESCE(shop_address1, '') || CASE WHEN (shop_address2 IS NULL OR regexp_matches(shop_address2, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) THEN '' ELSE ', ' || shop_address2 END AS street
FROM inspections
