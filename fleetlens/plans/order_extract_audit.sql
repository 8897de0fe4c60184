-- Per order number: its bikes, its lines in the order extract, and what the extract loses.
WITH counted AS (
    SELECT order_number, count(*) AS bikes,
           count(DISTINCT (coalesce(weight, 0), coalesce(bike_type, ''), coalesce(comment, ''))) AS different
    FROM bikes GROUP BY order_number
), joined AS (
    SELECT coalesce(o.order_number, b.order_number) AS order_number, o.status AS order_status,
           coalesce(bikes, 0) AS bike_count, o.order_number IS NULL AS unknown,
           coalesce(o.status IN ('OPEN', 'COMPLETE'), false) AS extracted, coalesce(different, 0) AS different
    FROM bike_orders o FULL JOIN counted b ON o.order_number = b.order_number
)
SELECT order_number, order_status, bike_count, CASE WHEN extracted THEN different ELSE 0 END AS line_count,
       CASE WHEN unknown THEN 'no order' WHEN NOT extracted THEN 'other status' WHEN bike_count = 0 THEN 'no bikes'
            WHEN different < bike_count THEN 'merged bikes' END AS loss
FROM joined
