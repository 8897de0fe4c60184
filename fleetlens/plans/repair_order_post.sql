-- Every item's document posted once: the service's recorded reply, if any.
SELECT i.inspection_item_id, r.status_code, r.body
FROM inspections i LEFT JOIN post_replies r ON i.inspection_item_id = r.inspection_item_id
