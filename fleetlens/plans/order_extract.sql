-- Typed, distinct order lines for statuses OPEN and COMPLETE, compared exactly.
SELECT DISTINCT
       CAST(o.order_number AS INTEGER) AS order_number,
       COALESCE(o.created_date, TIMESTAMP '2025-05-12 00:00:00') AS created_date,
       COALESCE(o.earliest_delivery_date, TIMESTAMP '1900-01-01 00:00:00') AS earliest_delivery_date,
       COALESCE(o.latest_delivery_date, TIMESTAMP '1900-01-01 00:00:00') AS latest_delivery_date,
       COALESCE(o.employee_taking_order, '') AS entered_by,
       o.status AS order_status,
       COALESCE(b.weight, CAST(0 AS DECIMAL(38,10))) AS weight,
       COALESCE(o.pieces, CAST(0 AS DECIMAL(38,10))) AS quantity,
       COALESCE(b.comment, '') AS comment,
       COALESCE(b.bike_type, '') AS bike_type
FROM bike_orders o JOIN bikes b ON o.order_number = b.order_number
WHERE o.status IN ('OPEN', 'COMPLETE')
ORDER BY order_number DESC
