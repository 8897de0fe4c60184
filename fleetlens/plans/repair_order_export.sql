-- Every inspection item with its document and delivery outcome.
-- Standard JSON only: NaN/Infinity tokens and trailing commas make a body unreadable.
WITH replies AS (
    SELECT i.inspection_item_id, r.status_code, r.body
    FROM inspections i LEFT JOIN post_replies r ON i.inspection_item_id = r.inspection_item_id
), classified AS (
    SELECT *, CASE WHEN NOT ok THEN 'transport_error'
                   WHEN NOT is_object THEN 'unreadable_reply'
                   WHEN list_contains(json_keys(CASE WHEN is_object THEN body ELSE '{}' END), 'message') THEN 'api_error'
                   ELSE 'success' END AS outcome
    FROM (SELECT *, COALESCE(status_code BETWEEN 200 AND 299, false) AS ok,
                 COALESCE(status_code BETWEEN 200 AND 299 AND json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,[ \t\n\r]*[\]}]')
                          AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_object
          FROM replies)
), outcomes AS (
    SELECT inspection_item_id, outcome = 'success' AS success, outcome,
           CASE WHEN status_code IS NULL THEN 'no reply from the service'
                WHEN NOT ok THEN 'HTTP status ' || CAST(status_code AS VARCHAR)
                WHEN outcome = 'unreadable_reply' THEN 'reply is not a JSON object'
                WHEN outcome = 'api_error'
                     THEN COALESCE('service error: ' || json_extract_string(CASE WHEN is_object THEN body END, '$.message'),
                                   'service error without text')
           END AS error_message
    FROM classified
), documents AS (
    SELECT inspection_item_id, inspection_id, json_object(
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
)
SELECT d.inspection_item_id, d.inspection_id, d.payload, o.success, o.outcome, o.error_message
FROM documents d JOIN outcomes o ON d.inspection_item_id = o.inspection_item_id
