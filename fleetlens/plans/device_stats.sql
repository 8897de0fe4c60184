-- Per-device statistics over the report range.
-- The standard deviation is presented to 9 decimal places.
SELECT device_id,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(pressure) AS avg_pressure,
       min(pressure) AS min_pressure, max(pressure) AS max_pressure,
       round(stddev_samp(temperature), 9) AS temp_std_dev
FROM plc_readings
WHERE ts BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-28 00:00:00'
GROUP BY device_id
