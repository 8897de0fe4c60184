-- Readings whose time lies in the report range, bounds included.
SELECT device_id, ts, temperature, pressure FROM plc_readings
WHERE ts BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-28 00:00:00'
