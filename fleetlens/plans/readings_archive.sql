-- Each distinct reading once, with its date.
SELECT DISTINCT device_id, ts, temperature, pressure, CAST(ts AS DATE) AS reading_date FROM plc_readings
