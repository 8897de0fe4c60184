-- Unbroken runs of a device's readings above 100 or below 0 degrees.
WITH taken AS (
    SELECT device_id, ts, max(temperature) AS temperature
    FROM plc_readings WHERE device_id IS NOT NULL AND temperature <> -999.0 GROUP BY device_id, ts
), sided AS (
    SELECT *, CASE WHEN temperature > 100 THEN 1 WHEN temperature < 0 THEN -1 ELSE 0 END AS side FROM taken
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts)
              - row_number() OVER (PARTITION BY device_id, side ORDER BY ts) AS run FROM sided
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts,
       CASE WHEN side > 0 THEN 'High Temperature Warning' ELSE 'Low Temperature Warning' END AS temperature_status,
       count(*) AS reading_count,
       CASE WHEN side > 0 THEN max(temperature) ELSE min(temperature) END AS extreme_temperature
FROM runs WHERE side <> 0 GROUP BY device_id, side, run
