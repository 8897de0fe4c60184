-- Recent reports as inbox messages after splitting and relative positions.
WITH split AS (
    SELECT report_id, loc_desc, distance, direction, location_ts, received_at, parts,
           CASE WHEN len(parts) IN (3, 4, 5) THEN regexp_replace(parts[2], '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE city END AS city,
           CASE WHEN len(parts) IN (3, 4) THEN regexp_replace(parts[3], '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
                WHEN len(parts) = 5 THEN regexp_replace(parts[4], '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE state END AS state,
           CASE WHEN len(parts) = 4 THEN regexp_replace(parts[4], '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
                WHEN len(parts) = 5 THEN regexp_replace(parts[5], '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE zip END AS zip
    FROM (SELECT *, string_split(loc_desc, ',') AS parts FROM locations)
), relative AS (
    SELECT report_id, loc_desc, state, zip, location_ts, received_at,
           CASE WHEN applies THEN regexp_replace(array_to_string(tokens[4:], ' '), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE city END AS city,
           CASE WHEN applies THEN CAST(tokens[1] AS DOUBLE) ELSE distance END AS distance,
           CASE WHEN applies THEN tokens[3] ELSE direction END AS direction
    FROM (SELECT *, COALESCE(len(parts) = 5 AND len(tokens) > 3
                             AND regexp_matches(tokens[1], '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false) AS applies
          FROM (SELECT *, string_split(city, ' ') AS tokens FROM split))
)
SELECT 'MobileComlocationReport' AS content_type, json_object('LocDesc', loc_desc, 'LocDescCity', city, 'LocDescState', state,
                   'LocDescZip', zip, 'LocDescDistance', COALESCE(distance, CAST(0 AS DOUBLE)),
                   'LocDescDirection', direction,
                   'locationDateTime', strftime(location_ts, '%Y-%m-%dT%H:%M:%S.%f')) AS data_file,
       'Generic' AS destination, 'Incoming' AS direction, 'Generic' AS source, 'New' AS status,
       'Workflow' AS entry_source
FROM relative
WHERE round_even(CAST(epoch_us(location_ts) AS DECIMAL(20,0)) / 1000, 0) > epoch_ms(TIMESTAMP '2025-05-10 00:00:00' - INTERVAL 48 HOUR)
