-- Lasting shifts in a device's temperature, by cumulative sums over hourly means.
WITH RECURSIVE means AS (
    SELECT device_id, date_trunc('hour', ts) AS hour, avg(temperature) AS x
    FROM (SELECT DISTINCT device_id, ts, temperature FROM plc_readings
          WHERE device_id IS NOT NULL AND temperature <> -999.0)
    GROUP BY ALL
), hours AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY hour) AS n,
           avg(x) OVER baseline AS m, greatest(stddev_samp(x) OVER baseline, 0.1) AS s, count(*) OVER baseline AS size
    FROM means WINDOW baseline AS (PARTITION BY device_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING)
), followed AS (
    SELECT device_id, 24::BIGINT AS n, m, s, 0::DOUBLE AS up, 0::DOUBLE AS down, 0::BIGINT AS up_from, 0::BIGINT AS down_from
    FROM hours WHERE n = 1 AND size = 24
    UNION ALL
    -- After a shift the next hour begins a baseline; otherwise it adds to the sums.
    SELECT device_id, CASE WHEN shifted THEN n + 23 ELSE n END, m, s,
           CASE WHEN shifted THEN 0 ELSE greatest(0, up + x - m - s / 2) END,
           CASE WHEN shifted THEN 0 ELSE greatest(0, down + m - x - s / 2) END,
           CASE WHEN up = 0 THEN n ELSE up_from END, CASE WHEN down = 0 THEN n ELSE down_from END
    FROM (SELECT h.device_id, h.n, h.x, h.size, f.up, f.down, f.up_from, f.down_from,
                 f.up > 8 * f.s OR f.down > 8 * f.s AS shifted,
                 CASE WHEN shifted THEN h.m ELSE f.m END AS m, CASE WHEN shifted THEN h.s ELSE f.s END AS s
          FROM followed f JOIN hours h ON h.device_id = f.device_id AND h.n = f.n + 1)
    WHERE NOT shifted OR size = 24
), shifts AS (
    SELECT device_id, n, m, CASE WHEN up > 8 * s THEN 'up' ELSE 'down' END AS direction,
           CASE WHEN up > 8 * s THEN up_from ELSE down_from END AS n_from
    FROM followed WHERE up > 8 * s OR down > 8 * s
)
SELECT device_id, max(hour) AS detected_at, direction, min(hour) AS started_at, shifts.m AS old_level, avg(x) AS new_level
FROM shifts JOIN hours h USING (device_id) WHERE h.n BETWEEN n_from AND shifts.n
GROUP BY device_id, shifts.n, direction, shifts.m
