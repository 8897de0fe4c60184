-- Order headers whose status is one of the default statuses, compared exactly.
SELECT * FROM bike_orders WHERE status IN ('OPEN', 'DELIVERED', 'STARTED', 'COMPLETE')
