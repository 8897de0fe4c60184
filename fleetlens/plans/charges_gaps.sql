-- Requested times that no complete reply covers; a reply with max_rows charges may be cut off.
-- Standard JSON only: NaN/Infinity tokens and trailing commas make a body unreadable.
WITH checked AS (
    SELECT request_id, body, COALESCE(status_code BETWEEN 200 AND 299 AND json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,[ \t\n\r]*[\]}]')
                    AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS ok
    FROM charge_replies
), spans AS (
    SELECT w.window_start, w.window_end,
           coalesce(r.ok AND json_array_length(CASE WHEN r.ok THEN r.body ELSE '[]' END) < w.max_rows, false) AS complete
    FROM charge_windows w LEFT JOIN checked r ON w.request_id = r.request_id
    WHERE w.window_start < w.window_end
), edges AS (
    SELECT window_start AS t FROM spans UNION SELECT window_end FROM spans
), steps AS (
    SELECT t AS a, lead(t) OVER (ORDER BY t) AS b FROM edges
), uncovered AS (
    SELECT a, b FROM steps WHERE b IS NOT NULL
      AND EXISTS (SELECT 1 FROM spans WHERE window_start <= a AND window_end >= b)
      AND NOT EXISTS (SELECT 1 FROM spans WHERE complete AND window_start <= a AND window_end >= b)
), grouped AS (
    SELECT a, b, sum(apart) OVER (ORDER BY a) AS g
    FROM (SELECT a, b, CASE WHEN lag(b) OVER (ORDER BY a) = a THEN 0 ELSE 1 END AS apart FROM uncovered)
)
SELECT min(a) AS gap_start, max(b) AS gap_end FROM grouped GROUP BY g
