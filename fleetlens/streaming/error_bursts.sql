-- Runs of three or more errors of a device, each at most 5 minutes after the one before.
WITH marked AS (
    SELECT device_id, ts, error_id,
           coalesce(ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts, error_id) > INTERVAL 5 MINUTES, true) AS apart
    FROM error_log WHERE device_id IS NOT NULL
), runs AS (
    SELECT *, sum(apart::INT) OVER (PARTITION BY device_id ORDER BY ts, error_id ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS error_count
FROM runs GROUP BY device_id, run HAVING count(*) >= 3
