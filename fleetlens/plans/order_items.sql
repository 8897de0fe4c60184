-- Order headers joined to their bikes.
SELECT o.order_number, o.created_date, o.earliest_delivery_date, o.latest_delivery_date,
       o.employee_taking_order, o.status, o.pieces, b.bike_id, b.weight, b.bike_type, b.comment
FROM bike_orders o JOIN bikes b ON o.order_number = b.order_number
