-- The charges service URL of every requested window.
SELECT request_id, 'https://api.example.com/charges/?dtstart=' || strftime(window_start, '%Y-%m-%dT%H:%M:%S.%fZ')
       || '&dtend=' || strftime(window_end, '%Y-%m-%dT%H:%M:%S.%fZ')
       || '&limit=' || CAST(max_rows AS VARCHAR) AS url
FROM charge_windows
