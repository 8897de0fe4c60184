-- The untyped order extract typed as order records. Shapes are checked with a
-- regular expression first because a plain cast accepts more (it rounds '2.5'
-- to an integer and reads '1e3' as a number).
WITH shaped AS (
    SELECT row_id, OrderNumber, CreatedDate, EarliestDeliverDate, LatestDeliveryDate,
           EnteredBy, OrderStatus, Weight, Quantity, Comment, BikeType,
           TRY_CAST(regexp_extract(OrderNumber, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS n_int,
           CASE WHEN regexp_matches(CreatedDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?$')
                THEN TRY_CAST(CreatedDate AS TIMESTAMP) END AS c_ts,
           CASE WHEN regexp_matches(EarliestDeliverDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?$')
                THEN TRY_CAST(EarliestDeliverDate AS TIMESTAMP) END AS e_ts,
           CASE WHEN regexp_matches(LatestDeliveryDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?$')
                THEN TRY_CAST(LatestDeliveryDate AS TIMESTAMP) END AS l_ts,
           CASE WHEN regexp_matches(Weight, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$')
                THEN TRY_CAST(replace(regexp_extract(Weight, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$', 1), ',', '') AS DECIMAL(38,10)) END AS w_dec,
           CASE WHEN regexp_matches(Quantity, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$')
                THEN TRY_CAST(replace(regexp_extract(Quantity, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$', 1), ',', '') AS DECIMAL(38,10)) END AS q_dec
    FROM raw_orders
)
SELECT row_id,
       CASE WHEN OrderNumber IS NULL OR OrderNumber = '' THEN 0 ELSE COALESCE(n_int, 0) END AS order_number,
       CASE WHEN CreatedDate IS NULL OR CreatedDate = '' THEN TIMESTAMP '2025-05-12 00:00:00'
            ELSE COALESCE(c_ts, TIMESTAMP '0001-01-01 00:00:00') END AS created_date,
       CASE WHEN EarliestDeliverDate IS NULL OR EarliestDeliverDate = '' THEN TIMESTAMP '2025-05-12 00:00:00'
            ELSE COALESCE(e_ts, TIMESTAMP '0001-01-01 00:00:00') END AS earliest_deliver_date,
       CASE WHEN LatestDeliveryDate IS NULL OR LatestDeliveryDate = '' THEN TIMESTAMP '2025-05-12 00:00:00'
            ELSE COALESCE(l_ts, TIMESTAMP '0001-01-01 00:00:00') END AS latest_delivery_date,
       COALESCE(EnteredBy, '') AS entered_by,
       COALESCE(OrderStatus, '') AS order_status,
       CASE WHEN Weight IS NULL OR Weight = '' THEN CAST(0 AS DECIMAL(38,10)) ELSE COALESCE(w_dec, CAST(0 AS DECIMAL(38,10))) END AS weight,
       CASE WHEN Quantity IS NULL OR Quantity = '' THEN CAST(0 AS DECIMAL(38,10)) ELSE COALESCE(q_dec, CAST(0 AS DECIMAL(38,10))) END AS quantity,
       COALESCE(Comment, '') AS comment,
       COALESCE(BikeType, '') AS bike_type
FROM shaped
