-- The readings table, every stored row once.
SELECT device_id, ts, temperature, pressure FROM plc_readings
