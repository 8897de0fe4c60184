-- Open and started orders whose latest delivery date lies before 2025-05-12.
SELECT o.order_number, o.status AS order_status, o.latest_delivery_date,
       CAST(floor(epoch(TIMESTAMP '2025-05-12' - o.latest_delivery_date) / 86400) AS INTEGER) AS days_late,
       count(b.bike_id) AS bike_count,
       CAST(coalesce(sum(b.weight), 0) AS DECIMAL(38,10)) AS total_weight
FROM bike_orders o LEFT JOIN bikes b ON o.order_number = b.order_number
WHERE o.status IN ('OPEN', 'STARTED') AND o.latest_delivery_date < TIMESTAMP '2025-05-12'
GROUP BY ALL
