-- Each device's latest time with the highest values reported then; -999 is no temperature.
WITH taken AS (
    SELECT device_id, ts, max(nullif(temperature, -999.0)) AS temperature, max(pressure) AS pressure
    FROM plc_readings WHERE device_id IS NOT NULL GROUP BY device_id, ts
)
SELECT device_id, ts AS last_ts, temperature, pressure,
       CASE WHEN temperature > 100 THEN 'High Temperature Warning'
            WHEN temperature < 0 THEN 'Low Temperature Warning' ELSE 'Normal' END AS temperature_status
FROM taken QUALIFY ts = max(ts) OVER (PARTITION BY device_id)
