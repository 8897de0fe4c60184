-- Statistics per device and calendar day over all readings, repeated rows included.
WITH days AS (
    SELECT *, CAST(ts AS DATE) AS reading_date,
           avg(temperature) OVER (PARTITION BY device_id, CAST(ts AS DATE)) AS mean
    FROM plc_readings
)
SELECT device_id, reading_date, count(*) AS reading_count, count(temperature) AS temperature_count,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, sum((temperature - mean) ** 2) AS temperature_sq_diff,
       count(pressure) AS pressure_count, avg(pressure) AS avg_pressure,
       min(pressure) AS min_pressure, max(pressure) AS max_pressure
FROM days
GROUP BY device_id, reading_date
