-- Device health report: per-device statistics over the report range, ranked by
-- The standard deviation is presented to 9 decimal places.
-- temperature variability, joined to the error roll-up, labelled and ordered.
WITH readings AS (
    SELECT * FROM plc_readings
    WHERE ts BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-28 00:00:00'
), stats AS (
    SELECT device_id,
           avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
           max(temperature) AS max_temperature, avg(pressure) AS avg_pressure,
           min(pressure) AS min_pressure, max(pressure) AS max_pressure,
           round(stddev_samp(temperature), 9) AS temp_std_dev
    FROM readings GROUP BY device_id
), ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY temp_std_dev DESC NULLS LAST) AS INTEGER) AS temp_variance_rank
    FROM stats
), errors AS (
    SELECT device_id, count(*) AS error_count,
           string_agg(error_message, '; ' ORDER BY ts, error_message) AS error_messages
    FROM error_log
    WHERE ts BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-28 00:00:00'
    GROUP BY device_id
)
SELECT r.device_id, r.avg_temperature, r.min_temperature, r.max_temperature,
       r.avg_pressure, r.min_pressure, r.max_pressure, r.temp_std_dev, r.temp_variance_rank,
       COALESCE(e.error_count, 0) AS error_count,
       COALESCE(e.error_messages, 'No Errors') AS error_messages,
       CASE WHEN r.avg_temperature > 100 THEN 'High Temperature Warning'
            WHEN r.avg_temperature < 0 THEN 'Low Temperature Warning'
            ELSE 'Normal' END AS temperature_status
FROM ranked r LEFT JOIN errors e ON r.device_id = e.device_id
ORDER BY r.temp_variance_rank, r.device_id
