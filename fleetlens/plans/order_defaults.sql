-- Order headers with the extract's defaults and the record's column names.
SELECT order_number,
       COALESCE(created_date, TIMESTAMP '2025-05-12 00:00:00') AS created_date,
       COALESCE(earliest_delivery_date, TIMESTAMP '1900-01-01 00:00:00') AS earliest_delivery_date,
       COALESCE(latest_delivery_date, TIMESTAMP '1900-01-01 00:00:00') AS latest_delivery_date,
       COALESCE(employee_taking_order, '') AS entered_by,
       status AS order_status,
       COALESCE(pieces, CAST(0 AS DECIMAL(38,10))) AS quantity
FROM bike_orders
