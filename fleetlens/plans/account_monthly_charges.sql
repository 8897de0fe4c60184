-- Charges per account, currency and month, each charge counted once.
-- Standard JSON only: NaN/Infinity tokens and trailing commas make a body unreadable.
WITH typed AS (
WITH checked AS (
    SELECT request_id, status_code, body,
           COALESCE(status_code BETWEEN 200 AND 299, false) AS ok_status,
           COALESCE(status_code BETWEEN 200 AND 299 AND json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,[ \t\n\r]*[\]}]')
                    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS ok
    FROM charge_replies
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
SELECT request_id, pos,
       TRY_CAST(json_extract_string(charge, '$.id') AS BIGINT) AS charge_id,
       CASE WHEN regexp_matches(json_extract_string(charge, '$.chargedAt'),
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+Z$')
            THEN TRY_CAST(regexp_replace(json_extract_string(charge, '$.chargedAt'), 'Z$', '') AS TIMESTAMP)
       END AS charged_at,
       TRY_CAST(json_extract_string(charge, '$.accountId') AS BIGINT) AS account_id,
       TRY_CAST(json_extract_string(charge, '$.amount') AS DECIMAL(18,2)) AS amount,
       json_extract_string(charge, '$.currency') AS currency,
       json_extract_string(charge, '$.memo') AS memo
FROM parsed WHERE success AND charge IS NOT NULL AND json_type(charge) = 'OBJECT'
), numbered AS (
    SELECT t.*, row_number() OVER (
        PARTITION BY charge_id, CASE WHEN charge_id IS NULL THEN (t.request_id, pos) END
        ORDER BY w.window_start NULLS LAST, t.request_id, pos) AS n
    FROM typed t LEFT JOIN charge_windows w ON t.request_id = w.request_id
)
SELECT account_id, currency, CAST(date_trunc('month', charged_at) AS DATE) AS month,
       count(*) AS charge_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM numbered WHERE n = 1 GROUP BY ALL
