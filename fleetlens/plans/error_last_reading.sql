-- Every error with its device's last reading at or before it; -999 is no temperature.
WITH taken AS (
    SELECT device_id, ts, max(nullif(temperature, -999.0)) AS temperature, max(pressure) AS pressure
    FROM plc_readings WHERE device_id IS NOT NULL GROUP BY device_id, ts
)
SELECT e.error_id, e.device_id, e.ts, e.error_message, r.ts AS reading_ts, r.temperature, r.pressure
FROM error_log e ASOF LEFT JOIN taken r ON e.device_id = r.device_id AND e.ts >= r.ts
