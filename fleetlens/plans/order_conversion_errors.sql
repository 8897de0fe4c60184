-- Cells of the untyped order extract that are neither null nor empty and do not
-- convert to their order-record type.
WITH cells AS (
    SELECT row_id, 'order_number' AS field, OrderNumber AS raw_value, 'int' AS target_type,
           TRY_CAST(regexp_extract(OrderNumber, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) IS NOT NULL AS ok
    FROM raw_orders
    UNION ALL
    SELECT row_id, 'created_date', CreatedDate, 'timestamp',
           regexp_matches(CreatedDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?$')
           AND TRY_CAST(CreatedDate AS TIMESTAMP) IS NOT NULL
    FROM raw_orders
    UNION ALL
    SELECT row_id, 'earliest_deliver_date', EarliestDeliverDate, 'timestamp',
           regexp_matches(EarliestDeliverDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?$')
           AND TRY_CAST(EarliestDeliverDate AS TIMESTAMP) IS NOT NULL
    FROM raw_orders
    UNION ALL
    SELECT row_id, 'latest_delivery_date', LatestDeliveryDate, 'timestamp',
           regexp_matches(LatestDeliveryDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?$')
           AND TRY_CAST(LatestDeliveryDate AS TIMESTAMP) IS NOT NULL
    FROM raw_orders
    UNION ALL
    SELECT row_id, 'weight', Weight, 'decimal(38,10)',
           TRY_CAST(replace(regexp_extract(Weight, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$', 1), ',', '') AS DECIMAL(38,10)) IS NOT NULL
           AND regexp_matches(Weight, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$')
    FROM raw_orders
    UNION ALL
    SELECT row_id, 'quantity', Quantity, 'decimal(38,10)',
           TRY_CAST(replace(regexp_extract(Quantity, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$', 1), ',', '') AS DECIMAL(38,10)) IS NOT NULL
           AND regexp_matches(Quantity, '^[ \t\n\x0B\f\r]*([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+))[ \t\n\x0B\f\r]*$')
    FROM raw_orders
)
SELECT row_id, field, raw_value, target_type FROM cells
WHERE raw_value IS NOT NULL AND raw_value <> '' AND NOT ok
