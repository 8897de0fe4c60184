-- The repair-order document of every inspection item.
SELECT inspection_item_id, json_object(
           'reparationNo', repair_order_number,
           'mechanicName', CASE WHEN (mechanic_name IS NULL OR regexp_matches(mechanic_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) THEN 'Default Co' ELSE mechanic_name END,
           'mechanicCompany', CASE WHEN (shop_name IS NULL OR regexp_matches(shop_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) THEN 'Default Co' ELSE shop_name END,
           'mechanicDateUtc', '2025-05-12T00:00:00.000000Z',
           'mechanicAddress', json_object('name', '', 'street', COALESCE(shop_address1, '') || CASE WHEN (shop_address2 IS NULL OR regexp_matches(shop_address2, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) THEN '' ELSE ', ' || shop_address2 END,
                                          'city', shop_city, 'district', shop_state,
                                          'country', shop_country, 'postalCode', shop_zip),
           'mechanicComment', comment,
           'fleetRepName', driver,
           'fleetRepDateUtc', strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ'),
           'fleetRepAddress', json_object('name', '', 'street', '', 'city', '', 'district', '',
                                          'country', '', 'postalCode', ''),
           'repairedInspectionItemIdList', json_array(inspection_item_id)) AS payload
FROM inspections
