-- Every window fetched and its reply expanded into rows.
-- Standard JSON only: NaN/Infinity tokens and trailing commas make a body unreadable.
WITH source AS (
    SELECT w.request_id, 'https://api.example.com/charges/?dtstart=' || strftime(window_start, '%Y-%m-%dT%H:%M:%S.%fZ')
       || '&dtend=' || strftime(window_end, '%Y-%m-%dT%H:%M:%S.%fZ')
       || '&limit=' || CAST(max_rows AS VARCHAR) AS url, r.status_code, r.body
    FROM charge_windows w LEFT JOIN charge_replies r ON w.request_id = r.request_id
), checked AS (
    SELECT request_id, status_code, body,
           COALESCE(status_code BETWEEN 200 AND 299, false) AS ok_status,
           COALESCE(status_code BETWEEN 200 AND 299 AND json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,[ \t\n\r]*[\]}]')
                    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS ok
    FROM source
), parsed AS (
    SELECT request_id, true AS success, CAST(i AS INTEGER) AS pos,
           CAST(json_extract(CASE WHEN ok THEN body END, '$[' || CAST(i AS VARCHAR) || ']') AS VARCHAR) AS charge,
           CAST(NULL AS VARCHAR) AS error_message
    FROM checked, range(CAST(json_array_length(CASE WHEN ok THEN body ELSE '[]' END) AS BIGINT)) AS t(i)
    UNION ALL
    SELECT request_id, true, NULL, NULL, NULL FROM checked
    WHERE ok AND json_array_length(CASE WHEN ok THEN body ELSE '[]' END) = 0
    UNION ALL
    SELECT request_id, false, NULL, NULL,
           CASE WHEN status_code IS NULL THEN 'no reply from the service'
                WHEN NOT ok_status THEN 'HTTP status ' || CAST(status_code AS VARCHAR)
                ELSE 'reply is not a JSON array' END
    FROM checked WHERE NOT ok
)
SELECT * FROM parsed
