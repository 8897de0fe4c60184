-- More than 6 hours without a reading of a device, with the errors it logged meanwhile.
WITH followed AS (
    SELECT device_id, ts AS last_ts, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS next_ts
    FROM plc_readings WHERE device_id IS NOT NULL
), silences AS (
    SELECT * FROM followed WHERE coalesce(next_ts, TIMESTAMP '2025-05-12') - last_ts > INTERVAL 6 HOURS
)
SELECT s.device_id, last_ts, next_ts, count(e.error_id) AS error_count
FROM silences s LEFT JOIN error_log e
     ON e.device_id = s.device_id AND e.ts > last_ts AND e.ts < coalesce(next_ts, TIMESTAMP '2025-05-12')
GROUP BY s.device_id, last_ts, next_ts
