-- Per inspection report: items accepted by the service and those still to deliver.
-- Standard JSON only: NaN/Infinity tokens and trailing commas make a body unreadable.
WITH replied AS (
WITH classified AS (
    SELECT *, CASE WHEN NOT ok THEN 'transport_error'
                   WHEN NOT is_object THEN 'unreadable_reply'
                   WHEN list_contains(json_keys(CASE WHEN is_object THEN body ELSE '{}' END), 'message') THEN 'api_error'
                   ELSE 'success' END AS outcome
    FROM (SELECT *, COALESCE(status_code BETWEEN 200 AND 299, false) AS ok,
                 COALESCE(status_code BETWEEN 200 AND 299 AND json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,[ \t\n\r]*[\]}]')
                          AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_object
          FROM post_replies)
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
)
SELECT * FROM outcomes
), items AS (
    SELECT i.inspection_id, i.inspection_item_id, coalesce(r.success, false) AS delivered
    FROM inspections i LEFT JOIN replied r ON i.inspection_item_id = r.inspection_item_id
)
SELECT inspection_id, count(*) AS item_count, count(*) FILTER (delivered) AS delivered_count,
       coalesce(list(inspection_item_id ORDER BY inspection_item_id) FILTER (NOT delivered), []) AS undelivered_items,
       bool_and(delivered) AS complete
FROM items GROUP BY inspection_id
