"""Declared schemas of the stored operational tables, for stream readers."""

INSPECTION_SCHEMA = (
    "inspection_item_id bigint, inspection_id bigint, part_id bigint, "
    "repair_order_number string, mechanic_name string, shop_name string, "
    "shop_address1 string, shop_address2 string, shop_city string, shop_state string, "
    "shop_country string, shop_zip string, comment string, driver string, ts timestamp_ntz"
)

CHARGE_WINDOW_SCHEMA = (
    "request_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, max_rows int"
)
