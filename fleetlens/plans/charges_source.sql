-- One call per window with the service's recorded reply, if any.
SELECT w.request_id, 'https://api.example.com/charges/?dtstart=' || strftime(window_start, '%Y-%m-%dT%H:%M:%S.%fZ')
       || '&dtend=' || strftime(window_end, '%Y-%m-%dT%H:%M:%S.%fZ')
       || '&limit=' || CAST(max_rows AS VARCHAR) AS url, r.status_code,
           CASE WHEN r.status_code IS NOT NULL THEN r.body END AS body
    FROM charge_windows w LEFT JOIN charge_replies r ON w.request_id = r.request_id
