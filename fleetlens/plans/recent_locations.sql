-- Location reports newer than 48 hours before 2025-05-10, in whole UTC
-- milliseconds rounded half to even; no upper bound.
SELECT * FROM locations
WHERE round_even(CAST(epoch_us(location_ts) AS DECIMAL(20,0)) / 1000, 0) > epoch_ms(TIMESTAMP '2025-05-10 00:00:00' - INTERVAL 48 HOUR)
