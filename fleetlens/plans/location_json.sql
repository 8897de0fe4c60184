-- Every report as its seven-key JSON body, nulls kept.
SELECT report_id, json_object('LocDesc', loc_desc, 'LocDescCity', city, 'LocDescState', state,
                   'LocDescZip', zip, 'LocDescDistance', COALESCE(distance, CAST(0 AS DOUBLE)),
                   'LocDescDirection', direction,
                   'locationDateTime', strftime(location_ts, '%Y-%m-%dT%H:%M:%S.%f')) AS data_file
FROM locations
