-- Report times as UTC epoch milliseconds, rounded half to even.
SELECT report_id, location_ts,
       CAST(round_even(CAST(epoch_us(location_ts) AS DECIMAL(20,0)) / 1000, 0) AS BIGINT) AS epoch_ms
FROM locations
