-- The ten most frequent kinds of errors per device over the report range. A kind is a message's
-- first line with A-Z in lower case, numbers as '#' and single spaces.
WITH kinds AS (
    SELECT device_id, ts, trim(regexp_replace(regexp_replace(
               translate(split_part(error_message, chr(10), 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS error_kind
    FROM error_log
    WHERE ts BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-28 00:00:00'
), counts AS (
    SELECT device_id, error_kind, count(*) AS error_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM kinds WHERE error_kind <> '' GROUP BY ALL
)
SELECT device_id, CAST(row_number() OVER (PARTITION BY device_id ORDER BY error_count DESC, error_kind) AS INTEGER) AS error_rank,
       error_kind, error_count, first_ts, last_ts
FROM counts
QUALIFY error_rank <= 10
