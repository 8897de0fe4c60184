-- Devices ranked by temperature standard deviation, largest first, nulls last.
-- The standard deviation is presented to 9 decimal places.
WITH stats AS (
    SELECT device_id, round(stddev_samp(temperature), 9) AS temp_std_dev
    FROM plc_readings
    WHERE ts BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-28 00:00:00'
    GROUP BY device_id
)
SELECT device_id, temp_std_dev,
       CAST(rank() OVER (ORDER BY temp_std_dev DESC NULLS LAST) AS INTEGER) AS temp_variance_rank
FROM stats
