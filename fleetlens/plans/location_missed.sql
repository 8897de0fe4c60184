-- Reports that had left the 450-second look-back whenever they landed; the earliest landing.
WITH landed AS (
    SELECT *, round_even(CAST(epoch_us(location_ts) AS DECIMAL(20,0)) / 1000, 0)
              <= round_even(CAST(epoch_us(received_at) - 450000000 AS DECIMAL(20,0)) / 1000, 0) AS missed
    FROM locations
), numbered AS (
    SELECT *, bool_and(missed) OVER (PARTITION BY report_id) AS all_missed,
           row_number() OVER (PARTITION BY report_id ORDER BY received_at, loc_desc NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, zip NULLS FIRST, distance NULLS FIRST, direction NULLS FIRST,
                              location_ts) AS n
    FROM landed
)
SELECT * EXCLUDE (missed, all_missed, n) FROM numbered WHERE all_missed AND n = 1
