-- Per-device error count and messages in (time, text) order over the report range.
SELECT device_id, count(*) AS error_count,
       string_agg(error_message, '; ' ORDER BY ts, error_message) AS error_messages
FROM error_log
WHERE ts BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-28 00:00:00'
GROUP BY device_id
