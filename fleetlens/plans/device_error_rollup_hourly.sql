-- Errors per device and clock hour over the report range.
SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS error_count
FROM error_log WHERE ts BETWEEN TIMESTAMP '2025-04-01' AND TIMESTAMP '2025-04-28'
GROUP BY ALL
