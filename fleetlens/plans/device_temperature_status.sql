-- Mean temperature of every device over all readings, with its status label.
SELECT device_id, avg(temperature) AS avg_temperature,
       CASE WHEN avg(temperature) > 100 THEN 'High Temperature Warning'
            WHEN avg(temperature) < 0 THEN 'Low Temperature Warning'
            ELSE 'Normal' END AS temperature_status
FROM plc_readings GROUP BY device_id
