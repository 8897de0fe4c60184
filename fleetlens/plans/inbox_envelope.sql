-- Every report wrapped as an inbox message.
SELECT 'MobileComlocationReport' AS content_type, json_object('LocDesc', loc_desc, 'LocDescCity', city, 'LocDescState', state,
                   'LocDescZip', zip, 'LocDescDistance', COALESCE(distance, CAST(0 AS DOUBLE)),
                   'LocDescDirection', direction,
                   'locationDateTime', strftime(location_ts, '%Y-%m-%dT%H:%M:%S.%f')) AS data_file,
       'Generic' AS destination, 'Incoming' AS direction, 'Generic' AS source, 'New' AS status,
       'Workflow' AS entry_source
FROM locations
